SELECT * EXCLUDE (levels) FROM (SELECT *, string_split(topic, '/') AS levels FROM broker_messages)
WHERE levels[1] = 'electrolyser' AND (levels[3] = 'irradiance' OR levels[4:] = ['status'])
