-- uses: model_frame_zero_filled
WITH cells AS (
    UNPIVOT (SELECT row_id, region, COLUMNS(* EXCLUDE (row_id, region, ts))::DOUBLE FROM model_frame_zero_filled)
    ON COLUMNS(* EXCLUDE (row_id, region))
)
SELECT a.region, a.name AS column_a, b.name AS column_b,
    CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
        THEN corr(a.value, b.value) END AS corr
FROM cells a JOIN cells b USING (row_id)
GROUP BY 1, 2, 3
