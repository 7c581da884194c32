-- uses: scored_forecasts
SELECT region, model_name, target_ts::DATE AS day,
    count(*) AS num_points, avg(error_mw) AS bias, avg(abs(error_mw)) AS mae, sqrt(avg(error_mw ** 2)) AS rmse
FROM scored_forecasts
GROUP BY 1, 2, 3
