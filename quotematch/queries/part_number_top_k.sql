SELECT text AS part_number,
       row_number() OVER (PARTITION BY text ORDER BY round(likeness, 9) DESC, id)::INT AS match_rank,
       id AS product_id, round(likeness, 9) AS pn_score
FROM ${text_likeness} JOIN supplier_products p ON p.part_number = other_text
WHERE round(likeness, 9) >= 0.6 AND text IN (SELECT part_number FROM request_items)
QUALIFY match_rank <= 5
