-- uses: finite_history
WITH scopes AS (
    SELECT 'region' AS scope, region, load_mw, temperature, humidity, wind_speed FROM finite_history
    UNION ALL SELECT 'all', '', load_mw, temperature, humidity, wind_speed FROM finite_history
    UNION ALL SELECT 'all', '', NULL, NULL, NULL, NULL
), measured AS (
    SELECT scope, region, load_mw, unnest(['temperature', 'humidity', 'wind_speed']) AS measure,
        unnest([temperature, humidity, wind_speed]) AS value
    FROM scopes
), pairs AS (
    SELECT *, if(value IS NULL, NULL, load_mw) AS a, if(load_mw IS NULL, NULL, value) AS b FROM measured
)
SELECT scope, region, measure, count(a) AS num_pairs,
    CASE WHEN least(max(a) - min(a), max(b) - min(b)) >= 1e-9 THEN corr(a, b) END AS corr
FROM pairs
GROUP BY 1, 2, 3
