-- uses: lagged_history holiday_dates
SELECT row_id, region, ts, load_mw, coalesce(lag_1h, 0) AS lag_1h, coalesce(lag_24h, 0) AS lag_24h,
    coalesce(lag_7d, 0) AS lag_7d, coalesce(rolling_mean_24h, 0) AS rolling_mean_24h,
    coalesce(temperature, 0) AS temperature, coalesce(humidity, 0) AS humidity, coalesce(wind_speed, 0) AS wind_speed,
    (ts::DATE IN (FROM holiday_dates))::INT AS is_holiday, (isodow(ts) > 5)::INT AS is_weekend,
    year(ts)::INT AS year, month(ts)::INT AS month, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS dayofweek,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS dayofweek_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dayofweek_cos
FROM lagged_history
