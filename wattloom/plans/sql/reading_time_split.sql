-- uses: valid_readings
SELECT reading_id, region, ts, position, if(position <= 4 * n // 5, 'train', 'test') AS two_way,
    CASE WHEN position <= 7 * n // 10 THEN 'train'
        WHEN position <= 7 * n // 10 + 3 * n // 20 THEN 'validation' ELSE 'test' END AS three_way
FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY ts, reading_id) AS position,
        count(*) OVER (PARTITION BY region) AS n
    FROM valid_readings
)
