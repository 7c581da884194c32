-- uses: timed_readings weather_observations
WITH means AS (
    SELECT measure, station_id, ts AS observed_at, avg(value) AS value FROM weather_observations GROUP BY ALL
)
SELECT reading_id, region, ts, load_mw,
    arg_max(value, observed_at) FILTER (measure = 'temperature') AS temperature,
    arg_max(value, observed_at) FILTER (measure = 'humidity') AS humidity,
    arg_max(value, observed_at) FILTER (measure = 'wind_speed') AS wind_speed
FROM timed_readings
    LEFT JOIN grid_regions g USING (region)
    LEFT JOIN (SELECT *, unnest([observed_at::DATE, observed_at::DATE + 1]) AS day FROM means) m
        ON m.station_id = g.station_id AND day = ts::DATE AND observed_at BETWEEN ts - INTERVAL 3 HOUR AND ts
GROUP BY ALL
