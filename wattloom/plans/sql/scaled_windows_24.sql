-- uses: sequence_windows window_scaler_parameters
WITH scalers AS (
    SELECT region, list(mean ORDER BY position) AS means, list(std ORDER BY position) AS stds
    FROM window_scaler_parameters
    GROUP BY region
)
SELECT row_id, split,
    [[(value - means[i + 1]) / stds[i + 1] FOR value, i IN features] FOR features IN inputs] AS inputs,
    (load_mw - means[1]) / stds[1] AS target_scaled
FROM sequence_windows JOIN scalers USING (region)
