-- uses: holiday_dates
WITH loads AS (
    SELECT region, ts::DATE AS day, load_mw, day IN (FROM holiday_dates) AS is_holiday
    FROM load_history
    WHERE isfinite(load_mw)
), festive AS (
    SELECT region, day AS holiday, avg(load_mw) AS holiday_load FROM loads WHERE is_holiday GROUP BY ALL
), usual AS (
    SELECT region, holiday, avg(load_mw) AS usual_load
    FROM (SELECT *, unnest([day - 7, day + 7]) AS holiday FROM loads WHERE NOT is_holiday)
    GROUP BY ALL
)
SELECT *, holiday_load / nullif(usual_load, 0) AS load_ratio FROM festive LEFT JOIN usual USING (region, holiday)
