SELECT *,
    CASE WHEN regexp_full_match(time_text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
        AND trim(time_text) NOT LIKE '0000%' THEN try_cast(trim(time_text) AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(load_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(load_text AS DOUBLE)) THEN try_cast(load_text AS DOUBLE) END AS load_mw
FROM load_readings
