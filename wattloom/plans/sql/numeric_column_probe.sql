WITH texts AS (
    SELECT 'load_readings' AS table_name, unnest(['region', 'time_text', 'load_text', 'remark']) AS column_name,
        unnest([list(region), list(time_text), list(load_text), list(remark)]) AS cells
    FROM load_readings
    UNION ALL SELECT 'weather_temperature', unnest(['time_text', 'temperature_text']),
        unnest([list(time_text), list(temperature_text)]) FROM weather_temperature
    UNION ALL SELECT 'weather_humidity', unnest(['time_text', 'humidity_text']),
        unnest([list(time_text), list(humidity_text)]) FROM weather_humidity
    UNION ALL SELECT 'weather_wind', unnest(['time_text', 'wind_speed_text']),
        unnest([list(time_text), list(wind_speed_text)]) FROM weather_wind
), parsed AS (
    SELECT table_name, column_name, coalesce(cells, []) AS known, [
        cell::DOUBLE FOR cell IN known
        IF regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE))
    ] AS numbers
    FROM texts
)
SELECT table_name, column_name, len(known) - list_count(known) AS null_values, len(numbers) AS numeric_values,
    list_count(known) - len(numbers) AS other_values, len(numbers) > 0 AS is_numeric,
    list_min(numbers) AS min_value, list_max(numbers) AS max_value
FROM parsed
