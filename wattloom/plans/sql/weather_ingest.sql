-- uses: weather_observations
SELECT station_id, date_trunc('hour', ts) AS ts,
    avg(value) FILTER (measure = 'temperature') AS temperature,
    avg(value) FILTER (measure = 'humidity') AS humidity,
    avg(value) FILTER (measure = 'wind_speed') AS wind_speed,
    count(*) AS observations
FROM weather_observations
GROUP BY 1, 2
