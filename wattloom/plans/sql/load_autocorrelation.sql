-- uses: latest_loads
WITH pairs AS (
    SELECT l.region, lag_hours, if(e.load_mw IS NULL, NULL, l.load_mw) AS a, e.load_mw AS b
    FROM (SELECT *, unnest(generate_series(1, 168))::INT AS lag_hours FROM latest_loads) l
        LEFT JOIN latest_loads e ON e.region = l.region AND e.ts = l.ts - to_hours(lag_hours)
)
SELECT region, lag_hours, count(a) AS num_pairs,
    CASE WHEN least(max(a) - min(a), max(b) - min(b)) >= 1e-9 THEN corr(a, b) END AS corr
FROM pairs
GROUP BY 1, 2
