-- uses: sequence_windows
WITH cells AS (
    SELECT region, 0 AS position, load_mw AS value FROM sequence_windows WHERE split = 'train'
    UNION ALL
    SELECT region, generate_subscripts(features, 1)::INT, unnest(features)
    FROM (SELECT region, unnest(inputs) AS features FROM sequence_windows WHERE split = 'train')
)
SELECT region, position, avg(value) AS mean, if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS std
FROM cells
GROUP BY 1, 2
