-- uses: valid_readings export_rows
SELECT region, ts, load_mw, source, source_id
FROM (
    SELECT region, ts, load_mw, received_at, 'feed' AS source, reading_id AS source_id, 0 AS line_no FROM valid_readings
    UNION ALL
    SELECT region, ts, load_mw, received_at, 'file', file_id, line_no FROM export_rows
)
WHERE ts IS NOT NULL AND load_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY source, received_at DESC, source_id DESC, line_no DESC) = 1
