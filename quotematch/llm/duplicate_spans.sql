-- Texts are written in hex, two digits to a byte, so that they can be cut within a character.
WITH docs AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), stretches AS (
    SELECT doc_id, unnest(range(0, n_bytes - 399, 400)) AS first, substr(digits, 2 * first + 1, 1598) AS stretch
    FROM docs
), windows AS (
    SELECT doc_id, first + place AS start, md5_number(substr(stretch, 2 * place + 1, 800)) AS content
    FROM (SELECT *, unnest(range(strlen(stretch) // 2 - 399)) AS place FROM stretches)
), marks AS (
    SELECT doc_id, start, true AS repeated FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
    UNION ALL
    SELECT doc_id, n_bytes, false FROM docs
), gaps AS (
    SELECT *, lag(start + 400, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS reach
    FROM marks QUALIFY start > reach OR reach = 0
)
SELECT doc_id, n_bytes, (n_bytes - sum(start - reach))::BIGINT AS n_removed,
    count(*) FILTER (repeated) AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * reach + 1, 2 * (start - reach)), '' ORDER BY start))) AS kept_sha256
FROM gaps JOIN docs USING (doc_id) GROUP BY doc_id, n_bytes
