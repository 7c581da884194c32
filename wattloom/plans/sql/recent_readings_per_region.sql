-- uses: timed_readings
SELECT reading_id, region, ts, load_mw,
    (row_number() OVER (PARTITION BY region ORDER BY ts DESC, reading_id DESC))::INT AS recency_rank
FROM timed_readings
QUALIFY recency_rank <= 100000
