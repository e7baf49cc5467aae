WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
        regexp_extract_all(left(filter_order, step - 1), '.') AS before
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
), docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
    FROM docs
), walked AS (
    SELECT *, contains(failed, letter) AS fails, list_has_any(before, regexp_extract_all(failed, '.')) AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
        sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
        sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(NOT gone AND fails AND good, n, 0))::BIGINT AS good_lost,
        sum(if(NOT gone AND fails AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
