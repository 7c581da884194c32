-- uses: typed_readings
WITH loads AS (
    SELECT region, unnest(['All', if(isodow(ts) > 5, 'Weekend', 'Weekday')]) AS day_type, load_mw
    FROM typed_readings
    WHERE ts IS NOT NULL AND load_mw IS NOT NULL
), boxes AS (
    SELECT region, day_type, quantile_cont(load_mw, 0.25) AS q1, quantile_cont(load_mw, 0.5) AS median,
        quantile_cont(load_mw, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM loads
    GROUP BY 1, 2
)
SELECT region, day_type, count(*) AS num_rows, q1, median, q3,
    least(min(load_mw) FILTER (load_mw >= low), q1) AS whisker_low,
    greatest(max(load_mw) FILTER (load_mw <= high), q3) AS whisker_high,
    count(*) FILTER (load_mw NOT BETWEEN low AND high) AS num_outliers
FROM loads JOIN boxes USING (region, day_type)
GROUP BY region, day_type, q1, median, q3
