SELECT name, coalesce(known_words, 0) AS known_words, embedding
FROM (SELECT DISTINCT name FROM request_items WHERE name IS NOT NULL)
LEFT JOIN ${text_vectors} ON text = name
