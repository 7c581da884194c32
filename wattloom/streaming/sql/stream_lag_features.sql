-- uses: settled_loads
SELECT h.*, a.load_mw AS lag_1h, b.load_mw AS lag_24h, c.load_mw AS lag_7d,
    avg(h.load_mw) OVER (
        PARTITION BY h.region ORDER BY h.ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS rolling_mean_24h
FROM settled_loads h
    LEFT JOIN settled_loads a ON a.region = h.region AND a.ts = h.ts - INTERVAL 1 HOUR
    LEFT JOIN settled_loads b ON b.region = h.region AND b.ts = h.ts - INTERVAL 24 HOUR
    LEFT JOIN settled_loads c ON c.region = h.region AND c.ts = h.ts - INTERVAL 168 HOUR
