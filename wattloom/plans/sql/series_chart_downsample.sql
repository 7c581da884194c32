-- uses: typed_readings
WITH timed AS (
    SELECT region, ts, load_mw, date_diff('second', min(ts) OVER w, ts) AS elapsed,
        date_diff('second', min(ts) OVER w, max(ts) OVER w) AS span
    FROM typed_readings
    WHERE ts IS NOT NULL AND load_mw IS NOT NULL
    WINDOW w AS (PARTITION BY region)
)
SELECT region, (1000 * elapsed // (span + 1))::INT AS bucket, min(ts) AS first_ts, max(ts) AS last_ts,
    min(load_mw) AS min_load, avg(load_mw) AS avg_load, max(load_mw) AS max_load, count(*) AS num_rows
FROM timed
GROUP BY 1, 2
