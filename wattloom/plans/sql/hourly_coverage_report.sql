-- uses: hourly_grid_alignment valid_readings
WITH months AS (
    SELECT region, date_trunc('month', ts)::DATE AS month_start,
        count(*) AS expected_hours, count(load_mw) AS covered_hours
    FROM hourly_grid_alignment
    WHERE region IN (SELECT region FROM valid_readings)
    GROUP BY 1, 2
), oddities AS (
    SELECT region, date_trunc('month', ts)::DATE AS month_start,
        count(DISTINCT ts) FILTER (versions > 1) AS repeated,
        count(*) FILTER (ts <> date_trunc('hour', ts)) AS off_hour,
        count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late
    FROM (SELECT *, count(*) OVER (PARTITION BY region, ts) AS versions FROM valid_readings)
    GROUP BY 1, 2
)
SELECT months.*, covered_hours / expected_hours AS coverage, coalesce(repeated, 0) AS repeated_times,
    coalesce(off_hour, 0) AS off_hour_readings, coalesce(late, 0) AS late_readings
FROM months LEFT JOIN oddities USING (region, month_start)
