WITH pages AS (
    SELECT doc_id, source, md5(text) AS digest, count(*) OVER (PARTITION BY source) AS site_pages,
           string_split(text, chr(10)) AS lines
    FROM documents
), placed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, digest, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM pages
    )
), ends AS (
    SELECT doc_id, source, site_pages, place, unnest([left(bare, 32), right(bare, 32)]) AS line_end
    FROM placed
    WHERE bare <> ''
), known AS (
    SELECT DISTINCT doc_id, place, true AS is_known
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line_end) AS holders FROM ends)
    WHERE holders >= 3 AND 50 * holders > site_pages
), marked AS (
    SELECT *, sum(length(bare)) OVER page AS page_chars,
           4 * sum(if(is_known, length(bare), 0)) OVER page > 3 * sum(length(bare)) OVER page AS is_copy
    FROM placed LEFT JOIN known USING (doc_id, place)
    WINDOW page AS (PARTITION BY doc_id)
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER same_line AS holders,
           count(DISTINCT if(is_copy, NULL, doc_id)) OVER same_line AS own_holders,
           count(DISTINCT if(is_copy, NULL, digest)) OVER same_line AS own_texts
    FROM marked
    WINDOW same_line AS (PARTITION BY source, bare)
), judged AS (
    SELECT *, bare <> '' AND own_texts >= 3 AND 50 * if(is_shared, own_holders, holders) > site_pages AS goes
    FROM (SELECT *, is_copy AND holders >= 2 * own_holders AS is_shared FROM counted)
), spared AS (
    SELECT *,
           goes AND 2 * sum(if(goes AND is_shared, length(bare), 0)) OVER (PARTITION BY doc_id) <= page_chars AS dropped
    FROM judged
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines,
           count(*) FILTER (dropped) AS n_removed
    FROM spared
    GROUP BY doc_id
)
SELECT doc_id, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM pages LEFT JOIN rebuilt USING (doc_id)
