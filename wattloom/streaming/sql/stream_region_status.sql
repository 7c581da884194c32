-- uses: valid_readings
SELECT region, count(*) AS num_readings, avg(load_mw) AS avg_load, min(load_mw) AS min_load, max(load_mw) AS max_load,
    stddev_samp(load_mw) AS std_load, max(ts) AS last_ts,
    last(load_mw ORDER BY ts, received_at, reading_id) AS last_load_mw,
    date_diff('second', max(ts), max(max(ts)) OVER ()) // 3600 AS silent_hours
FROM valid_readings
GROUP BY region
