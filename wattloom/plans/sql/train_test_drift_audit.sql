-- uses: lagged_history
WITH ranges AS (
    SELECT region, min(load_mw) AS low, max(load_mw) AS high FROM lagged_history WHERE split = 'train' GROUP BY region
)
SELECT region, split, count(*) AS num_windows, min(ts) AS first_ts, max(ts) AS last_ts, avg(load_mw) AS mean_mw,
    stddev_pop(load_mw) AS std_mw, count(DISTINCT load_mw) = 1 AS is_constant,
    count(*) FILTER (was_filled) AS filled_targets,
    sum((load_mw NOT BETWEEN low AND high)::INT)::BIGINT AS outside_training
FROM lagged_history LEFT JOIN ranges USING (region)
WHERE split IS NOT NULL
GROUP BY region, split
