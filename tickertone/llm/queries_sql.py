"""DuckDB reference SQL for the ``documents`` queries, where they can be expressed in SQL."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

# The unigram baseline columns of ``language_model_scores``. The end token is the empty string.
WORD_COUNT_SCORES = r"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (
        -- The CRC-32 of the id's digits, bit by bit.
        SELECT *, xor(4294967295, list_reduce(
            flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)]
                     FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
            4294967295)) % 10 = 0 AS held_out
        FROM documents)),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
