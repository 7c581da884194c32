-- uses: typed_readings
WITH ranges AS (
    SELECT region, min(load_mw) AS low, (max(load_mw) - min(load_mw)) / 50 AS width
    FROM typed_readings
    WHERE load_mw IS NOT NULL
    GROUP BY region
), counts AS (
    SELECT region, if(width = 0, 0, least(floor((load_mw - low) / width), 49))::INT AS bin, count(*) AS n
    FROM typed_readings JOIN ranges USING (region)
    WHERE load_mw IS NOT NULL
    GROUP BY 1, 2
)
SELECT region, bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high, coalesce(n, 0) AS num_rows
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (region, bin)
