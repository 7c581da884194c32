-- uses: latest_loads
WITH days AS (
    SELECT region, ts + to_hours(ahead) AS origin_ts, list(load_mw ORDER BY ts) AS loads
    FROM (SELECT *, unnest(range(24)) AS ahead FROM latest_loads)
    GROUP BY 1, 2
    HAVING count(*) = 24
)
SELECT days.*, ts AS target_ts, load_mw AS target_mw
FROM days JOIN latest_loads l ON l.region = days.region AND ts = origin_ts + INTERVAL 24 HOUR
