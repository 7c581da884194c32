-- uses: lagged_history holiday_dates
WITH flagged AS (
    SELECT *, (ts::DATE IN (FROM holiday_dates))::INT AS is_holiday, (isodow(ts) > 5)::INT AS is_weekend
    FROM lagged_history
    WHERE has_loads
)
SELECT row_id, region, ts, load_mw, hour(ts)::INT AS hour, (dayofweek(ts) + 1)::INT AS dow,
    coalesce(lag_1h, avg(lag_1h) OVER w, 0) AS lag_1h,
    coalesce(lag_24h, avg(lag_24h) OVER w, 0) AS lag_24h,
    coalesce(lag_7d, avg(lag_7d) OVER w, 0) AS lag_7d,
    coalesce(rolling_mean_24h, avg(rolling_mean_24h) OVER w, 0) AS rolling_mean_24h,
    coalesce(temperature, avg(temperature) OVER w, 0) AS temperature,
    coalesce(humidity, avg(humidity) OVER w, 0) AS humidity,
    coalesce(wind_speed, avg(wind_speed) OVER w, 0) AS wind_speed,
    is_holiday, is_weekend,
    coalesce(temperature * is_weekend, avg(temperature * is_weekend) OVER w, 0) AS temp_x_weekend,
    coalesce(temperature * is_holiday, avg(temperature * is_holiday) OVER w, 0) AS temp_x_holiday
FROM flagged
WINDOW w AS (PARTITION BY region)
