SELECT text AS name,
       row_number() OVER (PARTITION BY text ORDER BY round(cosine, 9) DESC, product_id)::INT
           AS match_rank,
       product_id, round(cosine, 9) AS vector_similarity
FROM ${text_cosines}
WHERE text IN (SELECT name FROM request_items)
QUALIFY match_rank <= 5
