-- uses: finite_history
WITH filled AS (
    SELECT * EXCLUDE (load_mw), load_mw IS NULL AS was_filled,
        count(load_mw) OVER (PARTITION BY region) > 0 AS has_loads,
        coalesce(
            last_value(load_mw IGNORE NULLS) OVER (PARTITION BY region ORDER BY place),
            last_value(load_mw IGNORE NULLS) OVER (PARTITION BY region ORDER BY place DESC),
            0
        ) AS load_mw
    FROM finite_history
)
SELECT *, lag(load_mw, 1) OVER w AS lag_1h, lag(load_mw, 24) OVER w AS lag_24h, lag(load_mw, 168) OVER w AS lag_7d,
    avg(load_mw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24h,
    CASE WHEN place > 12 THEN if(place - 12 <= 4 * (region_rows - 12) // 5, 'train', 'test') END AS split
FROM filled
WINDOW w AS (PARTITION BY region ORDER BY place)
