-- uses: latest_loads
SELECT f.region, model_name, target_ts, load_mw AS actual_mw, predicted_mw, predicted_mw - load_mw AS error_mw
FROM forecast_log f JOIN latest_loads a ON a.region = f.region AND a.ts = f.target_ts
WHERE isfinite(predicted_mw) AND issued_at <= target_ts
QUALIFY row_number() OVER (PARTITION BY f.region, model_name, target_ts ORDER BY issued_at DESC, forecast_id DESC) = 1
