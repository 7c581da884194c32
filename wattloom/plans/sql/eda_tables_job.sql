-- uses: finite_history
WITH summary AS (
    SELECT region, avg(load_mw) AS avg_load, min(load_mw) AS min_load, max(load_mw) AS max_load,
        stddev_samp(load_mw) AS std_load, count(*)::DOUBLE AS num_rows
    FROM finite_history
    GROUP BY region
), ranged AS (
    SELECT load_mw, min(load_mw) OVER () AS low, max(load_mw) OVER () AS high FROM finite_history
), missing AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (place, region_rows))) FROM finite_history
)
SELECT 'summary_per_region' AS report, region AS item, measure, value
FROM summary UNPIVOT INCLUDE NULLS (value FOR measure IN (avg_load, min_load, max_load, std_load, num_rows))
UNION ALL SELECT 'hourly_pattern', hour(ts)::TEXT, 'avg_load', avg(load_mw) FROM finite_history GROUP BY 2
UNION ALL SELECT 'daily_pattern', ts::DATE::TEXT, 'avg_load', avg(load_mw) FROM finite_history GROUP BY 2
UNION ALL SELECT 'weekly_pattern', weekofyear(ts)::TEXT, 'avg_load', avg(load_mw) FROM finite_history GROUP BY 2
UNION ALL SELECT 'dow_pattern', (dayofweek(ts) + 1)::TEXT, 'avg_load', avg(load_mw) FROM finite_history GROUP BY 2
UNION ALL
SELECT 'histogram',
    CASE WHEN load_mw IS NULL THEN 'null' WHEN low = high THEN '0'
        ELSE least(floor((load_mw - low) / ((high - low) / 20)), 19)::INT::TEXT END,
    'count', count(*)
FROM ranged
GROUP BY 2
UNION ALL SELECT 'missing_values', item, 'missing_count', value FROM missing UNPIVOT (value FOR item IN (COLUMNS(*)))
