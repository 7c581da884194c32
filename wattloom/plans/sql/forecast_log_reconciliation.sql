-- uses: latest_loads
WITH contested AS (
    SELECT *, arg_max(forecast_id, (issued_at, forecast_id))
        FILTER (isfinite(predicted_mw) AND issued_at <= target_ts)
        OVER (PARTITION BY region, model_name, target_ts) AS winner
    FROM (SELECT DISTINCT * FROM forecast_log)
), judged AS (
    SELECT f.*, load_mw,
        CASE WHEN NOT coalesce(isfinite(predicted_mw), false) THEN 'no_value'
            WHEN issued_at > target_ts THEN 'issued_late'
            WHEN forecast_id <> winner THEN 'superseded'
            WHEN load_mw IS NULL THEN 'no_actual'
            ELSE 'scored' END AS verdict
    FROM contested f LEFT JOIN latest_loads a ON a.region = f.region AND a.ts = f.target_ts
)
SELECT forecast_id, region, model_name, target_ts, verdict, if(verdict = 'superseded', winner, NULL) AS superseded_by,
    if(isfinite(predicted_mw), predicted_mw, NULL) AS predicted_mw, load_mw AS actual_mw,
    if(verdict = 'scored', predicted_mw - load_mw, NULL) AS error_mw
FROM judged
