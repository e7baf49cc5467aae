-- The vector of every item name and typed text that has a known word.
WITH texts AS (
    SELECT name AS text FROM request_items
    UNION SELECT trim(lower(typed_text), ' ') FROM typed_lookups
),
tokens AS (
    SELECT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM texts
),
elements AS (
    SELECT text, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS element
    FROM tokens JOIN word_vectors USING (word)
),
sums AS (SELECT text, place, count(*) AS words, sum(element) AS total FROM elements GROUP BY ALL)
SELECT text, max(words)::INT AS known_words, list(total::FLOAT ORDER BY place) AS embedding,
       list(total::FLOAT ORDER BY place)::DOUBLE[] AS vector,
       nullif(sqrt(sum(pow(total::FLOAT::DOUBLE, 2))), 0) AS norm
FROM sums GROUP BY text
