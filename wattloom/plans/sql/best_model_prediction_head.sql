-- uses: scored_forecasts model_leaderboard
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY target_ts))::INT AS step,
    model_name, target_ts, actual_mw, predicted_mw
FROM scored_forecasts JOIN model_leaderboard USING (region, model_name)
WHERE is_best
QUALIFY step <= 200
