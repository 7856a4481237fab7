-- Every string of 50 bytes is spelled out in hex, and a byte goes if a string over it has an earlier document.
WITH runs AS (
    SELECT doc_id, place, digits[2 * place + 1:2 * place + 100] AS run
    FROM (SELECT doc_id, encode(hex(encode(text))) AS digits, unnest(range(strlen(text))) AS place FROM documents)
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (
        SELECT
            doc_id,
            place,
            decode(run[1:2]) AS byte,
            octet_length(run) = 100 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
        FROM runs
    )
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT continues) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents
LEFT JOIN (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues FROM judged)
    USING (doc_id)
GROUP BY doc_id
