SELECT region, (isodow(ts) > 5)::INT AS is_weekend, (2 * floor(temperature / 2))::BIGINT AS band_low,
    count(*) AS num_rows, avg(load_mw) AS avg_load, stddev_samp(load_mw) AS std_load
FROM load_history
WHERE isfinite(load_mw) AND isfinite(temperature)
GROUP BY 1, 2, 3
