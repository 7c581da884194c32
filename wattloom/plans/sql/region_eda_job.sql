-- uses: lagged_history
SELECT region, pattern, bucket::INT AS bucket, avg(load_mw) AS avg_load, count(*) AS num_rows
FROM (
    SELECT region, load_mw, unnest(['hour', 'dayofweek', 'month']) AS pattern,
        unnest([hour(ts), isodow(ts) - 1, month(ts)]) AS bucket
    FROM lagged_history
)
GROUP BY 1, 2, 3
