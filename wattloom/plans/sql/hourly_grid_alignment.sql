-- uses: hourly_loads
WITH grid AS (
    SELECT region, unnest((SELECT generate_series(min(ts), max(ts), INTERVAL 1 HOUR) FROM hourly_loads)) AS ts
    FROM (SELECT DISTINCT region FROM load_readings)
)
SELECT region, ts, load_mw, coalesce(num_readings, 0) AS num_readings,
    CASE WHEN load_mw IS NOT NULL THEN 'observed'
        WHEN count(load_mw) OVER (PARTITION BY region ORDER BY ts) > 0
            AND count(load_mw) OVER (PARTITION BY region ORDER BY ts DESC) > 0 THEN 'gap'
        ELSE 'outside' END AS status
FROM grid LEFT JOIN hourly_loads USING (region, ts)
