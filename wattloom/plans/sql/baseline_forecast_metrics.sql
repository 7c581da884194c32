-- uses: lagged_history
SELECT region, model_name, count(*) AS num_points, sqrt(avg((predicted - load_mw) ** 2)) AS rmse,
    avg(abs(predicted - load_mw)) AS mae,
    if(min(load_mw) = max(load_mw), (rmse < 1e-9)::DOUBLE, 1 - rmse ** 2 / var_pop(load_mw)) AS r2
FROM lagged_history UNPIVOT (predicted FOR model_name IN (lag_1h, lag_24h, lag_7d, rolling_mean_24h))
WHERE split = 'test'
GROUP BY region, model_name
