SELECT row_id, region, ts,
    CASE WHEN isfinite(load_mw) THEN load_mw END AS load_mw,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
    CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
    row_number() OVER (PARTITION BY region ORDER BY ts, row_id) AS place,
    count(*) OVER (PARTITION BY region) AS region_rows
FROM load_history
