WITH trimmed AS (
    SELECT DISTINCT file_name, line_no, trim(line_text, ' ' || chr(9) || chr(10) || chr(13)) AS line
    FROM failure_csv_lines
), split AS (
    SELECT file_name, line_no, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM trimmed WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,){23}')
)
SELECT file_name, line_no, f[1]::DOUBLE AS run_time,
    f[2]::DOUBLE AS cell_1_voltage, f[3]::DOUBLE AS cell_2_voltage, f[4]::DOUBLE AS cell_3_voltage,
    f[5]::DOUBLE AS cell_4_voltage, f[6]::DOUBLE AS cell_5_voltage, f[7]::DOUBLE AS stack_current,
    f[8]::DOUBLE AS stack_voltage, f[9]::DOUBLE AS stack_temperature, f[10]::DOUBLE AS stack_pressure,
    f[11]::DOUBLE AS h2_flow_rate, f[12]::DOUBLE AS o2_flow_rate, f[13]::DOUBLE AS water_flow,
    f[14]::DOUBLE AS tank_pressure, f[15]::DOUBLE AS h2_o2_ratio, f[16]::DOUBLE AS efficiency,
    f[17]::DOUBLE AS power, f[18]::DOUBLE AS irradiance, lower(f[19]) = 'true' AS is_tripped, f[20] AS fault_type,
    f[21]::DOUBLE AS fault_severity, f[22]::DOUBLE AS time_to_failure, f[23]::BIGINT AS run_id
FROM split
WHERE f[1] IS NOT NULL
    AND regexp_full_match(f[23], '[+-]?[0-9]+') AND TRY_CAST(f[23] AS BIGINT) IS NOT NULL
    AND coalesce(lower(f[19]), 'true') IN ('true', 'false')
    AND list_bool_and([
        x IS NULL OR (regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))
        FOR x IN f[1:18] || [f[21], nullif(f[22], 'inf')]
    ])
