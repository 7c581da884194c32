-- uses: hourly_loads
WITH located AS (
    SELECT region, ts, load_mw, coalesce(market, 'unknown') AS market
    FROM hourly_loads LEFT JOIN grid_regions USING (region)
)
SELECT market, ts, sum(load_mw) AS total_mw, count(*) AS reporting_regions, regions - count(*) AS silent_regions
FROM (SELECT *, count(DISTINCT region) OVER (PARTITION BY market) AS regions FROM located)
GROUP BY market, ts, regions
