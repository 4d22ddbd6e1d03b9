SELECT DISTINCT electrolyser_id, run_time,
    coalesce(stack_current > 2.0, false) AS high_current,
    coalesce(stack_temperature > 60, false) AS high_temperature,
    coalesce(tank_pressure > 25, false) AS high_pressure,
    coalesce(greatest(*COLUMNS('^cell_')) - least(*COLUMNS('^cell_')) > 0.5, false) AS wide_spread,
    high_current OR high_temperature OR high_pressure OR wide_spread AS alarm
FROM labelled_runs
