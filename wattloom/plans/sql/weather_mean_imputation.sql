-- uses: finite_history
SELECT row_id, region, ts, is_train,
    coalesce(temperature, avg(temperature) FILTER (is_train) OVER w, 0) AS temperature,
    coalesce(humidity, avg(humidity) FILTER (is_train) OVER w, 0) AS humidity,
    coalesce(wind_speed, avg(wind_speed) FILTER (is_train) OVER w, 0) AS wind_speed,
    (3 - list_count([temperature, humidity, wind_speed]))::INT AS imputed_values
FROM (SELECT *, place <= 7 * region_rows // 10 AS is_train FROM finite_history)
WINDOW w AS (PARTITION BY region)
