-- uses: valid_readings
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, region, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS num_readings, load_mw
FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY ts, reading_id)
        - row_number() OVER (PARTITION BY region, load_mw ORDER BY ts, reading_id) AS run
    FROM valid_readings
)
GROUP BY region, load_mw, run
HAVING count(*) >= 6
