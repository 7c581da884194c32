-- uses: model_frame_zero_filled
SELECT row_id, region, ts,
    if(row_number() OVER w - 12 <= 4 * (count(*) OVER (PARTITION BY region) - 12) // 5, 'train', 'test') AS split,
    flatten(list([load_mw, lag_1h, lag_24h, lag_7d, rolling_mean_24h, temperature, humidity, wind_speed,
        is_holiday, is_weekend, year, month, hour, dayofweek, hour_sin, hour_cos, dayofweek_sin, dayofweek_cos])
        OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) AS predictors,
    load_mw AS target_mw
FROM model_frame_zero_filled
WINDOW w AS (PARTITION BY region ORDER BY ts, row_id)
QUALIFY row_number() OVER w > 12
