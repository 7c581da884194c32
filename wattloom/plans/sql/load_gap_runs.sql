-- uses: hourly_loads
SELECT region, ts + INTERVAL 1 HOUR AS gap_start, lead(ts) OVER w - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', ts, lead(ts) OVER w) - 1 AS missing_hours,
    load_mw AS load_before_mw, lead(load_mw) OVER w AS load_after_mw
FROM hourly_loads
WINDOW w AS (PARTITION BY region ORDER BY ts)
QUALIFY missing_hours > 0
