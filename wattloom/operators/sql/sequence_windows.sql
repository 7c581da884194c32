-- uses: model_frame_mean_filled
WITH framed AS (
    SELECT row_id, region, load_mw, row_number() OVER w - 24 AS number, count(*) OVER (PARTITION BY region) - 24 AS n,
        list([hour, dow, lag_1h, lag_24h, lag_7d, rolling_mean_24h, temperature, humidity, wind_speed,
            is_holiday, is_weekend, temp_x_weekend, temp_x_holiday])
            OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS inputs
    FROM model_frame_mean_filled
    WINDOW w AS (PARTITION BY region ORDER BY ts, row_id)
)
SELECT row_id, region, load_mw, inputs,
    CASE WHEN number <= 7 * n // 10 THEN 'train'
        WHEN number <= 7 * n // 10 + 3 * n // 20 THEN 'validation' ELSE 'test' END AS split
FROM framed
WHERE number > 0 AND 7 * n // 10 > 0
