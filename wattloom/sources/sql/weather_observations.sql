SELECT measure, station_id, try_cast(trim(time_text) AS TIMESTAMP) AS ts, try_cast(value_text AS DOUBLE) AS value
FROM (
    SELECT 'temperature' AS measure, station_id, time_text, temperature_text AS value_text FROM weather_temperature
    UNION ALL SELECT 'humidity', station_id, time_text, humidity_text FROM weather_humidity
    UNION ALL SELECT 'wind_speed', station_id, time_text, wind_speed_text FROM weather_wind
)
WHERE station_id IS NOT NULL AND year(ts) > 0 AND isfinite(value)
    AND regexp_full_match(time_text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
    AND regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
