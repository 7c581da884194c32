-- uses: valid_readings
SELECT region, ts, load_mw
FROM valid_readings
WHERE ts = date_trunc('hour', ts)
QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY received_at DESC, reading_id DESC) = 1
