-- uses: scored_forecasts holiday_dates
SELECT region, model_name,
    CASE WHEN holiday IS NOT NULL THEN 'Holiday'
        WHEN isodow(target_ts) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    hour(target_ts)::INT AS hour,
    count(*) AS num_points, avg(error_mw) AS bias, avg(abs(error_mw)) AS mae, sqrt(avg(error_mw ** 2)) AS rmse
FROM scored_forecasts LEFT JOIN holiday_dates ON holiday = target_ts::DATE
GROUP BY 1, 2, 3, 4
