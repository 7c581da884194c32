-- uses: hourly_loads
WITH located AS (SELECT * FROM hourly_loads JOIN grid_regions USING (region))
SELECT a.region AS region_a, b.region AS region_b, station_id, count(*) AS shared_hours,
    CASE WHEN least(max(a.load_mw) - min(a.load_mw), max(b.load_mw) - min(b.load_mw)) >= 1e-9
        THEN corr(a.load_mw, b.load_mw) END AS corr
FROM located a JOIN located b USING (station_id, ts)
WHERE a.region < b.region
GROUP BY 1, 2, 3
