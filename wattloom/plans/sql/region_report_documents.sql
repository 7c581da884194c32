-- uses: model_leaderboard
WITH listed AS (
    SELECT region, list({name: model_name, rmse: rmse, mae: mae, r2: r2} ORDER BY model_rank) AS models
    FROM model_leaderboard
    GROUP BY region
)
SELECT region, num_rows, greatest(num_rows - 12, 0) AS sequences_created, 'load_mw' AS target_column,
    coalesce(models, []) AS model_performance, models[1] AS best_model
FROM (SELECT region, count(*) AS num_rows FROM load_history GROUP BY region) LEFT JOIN listed USING (region)
