-- uses: scored_forecasts
WITH metrics AS (
    SELECT region, model_name, count(*) AS num_points, sqrt(avg(error_mw ** 2)) AS rmse, avg(abs(error_mw)) AS mae,
        if(min(actual_mw) = max(actual_mw), (rmse < 1e-9)::DOUBLE, 1 - avg(error_mw ** 2) / var_pop(actual_mw)) AS r2
    FROM scored_forecasts
    GROUP BY region, model_name
)
SELECT *, (row_number() OVER w)::INT AS model_rank, row_number() OVER w = 1 AS is_best
FROM metrics
WINDOW w AS (PARTITION BY region ORDER BY round(rmse, 6), model_name)
