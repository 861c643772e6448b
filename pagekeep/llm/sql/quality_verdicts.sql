-- The result of quality_verdicts, for DuckDB.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS eight_words
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',', IF(n_words < 20, 'few_words', NULL),
                     IF(100 * n_repeat_words > 30 * n_words, 'repeated_words', NULL),
                     IF(100 * n_symbols > 10 * n_words, 'symbols', NULL),
                     IF(100 * n_dup_lines > 30 * len(lines), 'repeated_lines', NULL),
                     IF(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL)) AS failed_rules,
           failed_rules != '' AS failed
    FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source AS host, count(*) AS pages, count(*) FILTER (failed) AS failures FROM measured GROUP BY source
), moments AS (
    SELECT avg(failures / pages) AS mean, var_pop(failures / pages) AS spread, avg(1 / pages) AS noise FROM hosts
), fitted AS (
    SELECT mean, mean * (1 - mean) AS possible, spread - possible * noise AS excess,
           IF(excess > 1e-12, least(greatest(possible * (1 - noise) / excess - 1, 2), 1000), 1000) AS strength
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rate <= 0.5 AS kept, rate AS host_failure_rate, rate > 0.5 AS host_rejected, failed_rules
FROM measured JOIN (SELECT host, (failures + mean * strength) / (pages + strength) AS rate FROM hosts, fitted)
    ON source IS NOT DISTINCT FROM host
