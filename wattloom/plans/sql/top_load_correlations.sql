-- uses: feature_correlation_matrix
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY round(corr, 6) DESC, column_b))::INT AS corr_rank,
    column_b AS feature, corr
FROM feature_correlation_matrix
WHERE column_a = 'load_mw' AND column_b <> 'load_mw' AND corr IS NOT NULL
QUALIFY corr_rank <= 10
