-- uses: valid_readings
SELECT reading_id, region, ts, load_mw,
    avg(load_mw) OVER (w ROWS 23 PRECEDING) AS rolling_24,
    stddev_samp(load_mw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24,
    avg(load_mw) OVER (
        PARTITION BY region ORDER BY ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS clock_mean_24h
FROM valid_readings
WINDOW w AS (PARTITION BY region ORDER BY ts, reading_id)
