-- The result of boilerplate_removal, for DuckDB.
WITH lines AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS source_pages,
           unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS number, text IS NULL AS absent
    FROM documents
), judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS stripped FROM lines
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, stripped) AS pages,
           stripped != '' AND pages >= 5 AND pages / source_pages > 0.01 AS dropped
    FROM judged
)
SELECT doc_id, source,
       IF(absent, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS text,
       count(*) FILTER (dropped) AS n_removed,
       coalesce(list(number - 1 ORDER BY number) FILTER (dropped), []) AS removed_lines
FROM counted
GROUP BY doc_id, source, absent
