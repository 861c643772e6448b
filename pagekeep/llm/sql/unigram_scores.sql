-- The count-based columns of language_model_scores, for DuckDB. The empty string stands for the end token.
WITH checksummed AS (
    SELECT *, flatten([[ascii(digit) >> place FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]) AS bits,
           xor(list_reduce(bits, lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295), 4294967295)
               AS crc32
    FROM documents
), tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM checksummed
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, totals.tokens AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (totals.tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
