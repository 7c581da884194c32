-- uses: valid_readings
SELECT region, ts, first(load_mw ORDER BY received_at, reading_id) AS first_load_mw,
    last(load_mw ORDER BY received_at, reading_id) AS last_load_mw, avg(load_mw) AS mean_load_mw,
    count(*) AS versions, min(load_mw) <> max(load_mw) AS conflicting
FROM valid_readings
GROUP BY region, ts
