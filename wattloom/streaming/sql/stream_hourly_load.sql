-- uses: valid_readings
SELECT region, date_trunc('hour', r.ts) AS ts, avg(load_mw) AS avg_load, min(load_mw) AS min_load,
    max(load_mw) AS max_load, count(*) AS num_readings
FROM valid_readings r
WHERE received_at <= r.ts + INTERVAL 48 HOUR
GROUP BY 1, 2
