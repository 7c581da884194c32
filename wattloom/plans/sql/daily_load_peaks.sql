-- uses: valid_readings hourly_loads
WITH extremes AS (
    SELECT region, ts::DATE AS day, max(load_mw) AS peak_mw, first(ts ORDER BY load_mw DESC, ts) AS peak_ts,
        min(load_mw) AS min_mw
    FROM valid_readings
    GROUP BY 1, 2
), means AS (
    SELECT region, ts::DATE AS day, avg(load_mw) AS avg_mw, count(*)::INT AS covered_hours
    FROM hourly_loads
    GROUP BY 1, 2
)
SELECT *, CASE WHEN peak_mw > 0 THEN avg_mw / peak_mw END AS load_factor FROM extremes JOIN means USING (region, day)
