-- uses: valid_readings
WITH boxes AS (
    SELECT region, avg(load_mw) AS mean, stddev_samp(load_mw) AS deviation,
        quantile_cont(load_mw, 0.25) AS q1, quantile_cont(load_mw, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM valid_readings
    GROUP BY region
)
SELECT reading_id, region, ts, load_mw, if(load_mw < low, 'low', 'high') AS side,
    if(load_mw < low, low, high) AS fence_mw, (load_mw - mean) / deviation AS load_scaled
FROM valid_readings JOIN boxes USING (region)
WHERE load_mw NOT BETWEEN low AND high AND deviation > 0
