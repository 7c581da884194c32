-- uses: typed_readings
SELECT DISTINCT reading_id, region, ts, load_mw, received_at FROM typed_readings WHERE ts IS NOT NULL
