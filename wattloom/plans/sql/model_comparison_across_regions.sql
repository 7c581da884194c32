-- uses: model_leaderboard
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY region, metric ORDER BY round(if(metric = 'r2', -value, value), 6)) AS place
    FROM model_leaderboard UNPIVOT (value FOR metric IN (rmse, mae, r2))
)
SELECT model_name, metric, count(*) AS num_regions, avg(value) AS mean_value, median(value) AS median_value,
    count(*) FILTER (place = 1) AS wins
FROM ranked
GROUP BY model_name, metric
