-- The trigram set of every part number and typed text.
SELECT text, list_distinct(flatten([
    [substr('  ' || word || ' ', place, 3) FOR place IN range(1, length(word) + 2)]
    FOR word IN regexp_extract_all(lower(text), '[\p{L}\p{N}]+')
])) AS trigrams
FROM (
    SELECT part_number AS text FROM request_items
    UNION SELECT part_number FROM supplier_products
    UNION SELECT trim(lower(typed_text), ' ') FROM typed_lookups
)
WHERE text IS NOT NULL
