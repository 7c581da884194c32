-- uses: timed_readings holiday_dates
SELECT reading_id, ts, ts::DATE AS day, hour(ts)::INT AS hour, (dayofweek(ts) + 1)::INT AS dow,
    (isodow(ts) - 1)::INT AS dayofweek, weekofyear(ts)::INT AS week, month(ts)::INT AS month, year(ts)::INT AS year,
    CASE WHEN month(ts) IN (12, 1, 2) THEN 'winter' WHEN month(ts) <= 5 THEN 'spring'
        WHEN month(ts) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
    (isodow(ts) > 5)::INT AS is_weekend, (ts::DATE IN (FROM holiday_dates))::INT AS is_holiday,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS dayofweek_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dayofweek_cos
FROM timed_readings
