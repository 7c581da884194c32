WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM load_files
), lines AS (
    SELECT file_id, region, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM files
), split AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
    FROM lines
)
SELECT file_id, region, received_at, line_no::INT AS line_no,
    CASE WHEN regexp_full_match(fields[1], ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
        AND trim(fields[1]) NOT LIKE '0000%' THEN try_cast(trim(fields[1]) AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(fields[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(fields[2] AS DOUBLE)) THEN try_cast(fields[2] AS DOUBLE) END AS load_mw
FROM split
WHERE line_no > 0 AND file_id IN (SELECT file_id FROM split WHERE line_no = 0 AND len(fields) >= 2)
