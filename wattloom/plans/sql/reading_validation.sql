-- uses: typed_readings
SELECT region,
    CASE WHEN coalesce(trim(time_text, ' '), '') = '' THEN 'missing_time' WHEN ts IS NULL THEN 'bad_time'
        WHEN coalesce(trim(load_text, ' '), '') = '' THEN 'missing_load' WHEN load_mw IS NULL THEN 'bad_load'
        ELSE 'ok' END AS verdict,
    count(*) AS num_rows, count(DISTINCT reading_id) AS num_readings
FROM typed_readings
GROUP BY 1, 2
