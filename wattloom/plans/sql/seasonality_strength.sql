WITH loads AS (
    SELECT region, load_mw, unnest(['daily', 'weekly', 'yearly']) AS cycle,
        unnest([hour(ts), 24 * (isodow(ts) - 1) + hour(ts), month(ts)])::INT AS bucket
    FROM load_history
    WHERE isfinite(load_mw)
), centred AS (
    SELECT *, avg(load_mw) OVER (PARTITION BY region, cycle) AS mean,
        avg(load_mw) OVER (PARTITION BY region, cycle, bucket) AS bucket_mean
    FROM loads
)
SELECT region, cycle,
    CASE WHEN min(load_mw) < max(load_mw)
        THEN 1 - sum((load_mw - bucket_mean) ** 2) / sum((load_mw - mean) ** 2) END AS explained_share,
    first(bucket ORDER BY round(bucket_mean, 6) DESC, bucket) AS peak_bucket,
    first(bucket ORDER BY round(bucket_mean, 6), bucket) AS trough_bucket
FROM centred
GROUP BY region, cycle
