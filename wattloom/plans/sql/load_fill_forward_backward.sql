-- uses: timed_readings
SELECT reading_id, region, ts, coalesce(earlier, later, 0) AS load_mw,
    CASE WHEN own IS NOT NULL THEN 'none' WHEN earlier IS NOT NULL THEN 'forward'
        WHEN later IS NOT NULL THEN 'backward' ELSE 'zero' END AS filled_by
FROM (
    SELECT reading_id, region, ts, load_mw AS own,
        last_value(load_mw IGNORE NULLS) OVER (PARTITION BY region ORDER BY ts, reading_id) AS earlier,
        last_value(load_mw IGNORE NULLS) OVER (PARTITION BY region ORDER BY ts DESC, reading_id DESC) AS later
    FROM timed_readings
)
