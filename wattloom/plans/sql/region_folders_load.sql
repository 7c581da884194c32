SELECT region, count(ts) > 0 AS found, count(ts) AS num_rows, count(DISTINCT date_trunc('month', ts)) AS month_folders,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM grid_regions LEFT JOIN load_history USING (region)
GROUP BY region
