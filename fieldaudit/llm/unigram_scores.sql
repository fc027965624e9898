-- Add-one unigram scores. A space stands for the end of a text, and the checksum is worked out bit by bit.
WITH texts AS (
    SELECT doc_id,
           xor(list_reduce(
               list_transform(range(8 * length(doc_id::VARCHAR)),
                              lambda i: (ascii((doc_id::VARCHAR)[i // 8 + 1]) >> (i % 8) & 1)::BIGINT),
               lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
               4294967295::BIGINT), 4294967295) % 7 = 2 AS held_out,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || [' '] AS tokens
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
