-- uses: valid_readings
SELECT region, date_trunc('hour', ts) AS ts, avg(load_mw) AS load_mw, count(*) AS num_readings
FROM valid_readings
GROUP BY 1, 2
