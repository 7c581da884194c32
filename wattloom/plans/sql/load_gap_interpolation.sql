-- uses: valid_readings
WITH points AS (
    SELECT region, ts, avg(load_mw) AS load_mw FROM valid_readings GROUP BY ALL
), grid AS (
    SELECT region, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM points
    GROUP BY region
)
SELECT g.region, g.ts,
    a.load_mw + if(a.ts = b.ts, 0, (b.load_mw - a.load_mw) * epoch(g.ts - a.ts) / epoch(b.ts - a.ts)) AS load_mw,
    a.ts <> b.ts AS interpolated
FROM grid g
    ASOF JOIN points a ON a.region = g.region AND a.ts <= g.ts
    ASOF JOIN points b ON b.region = g.region AND b.ts >= g.ts
