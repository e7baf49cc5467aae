WITH products AS (
    SELECT id, part_number, embedding::DOUBLE[] AS vector FROM supplier_products
    WHERE part_number IS NOT NULL AND (list_max(embedding) > 0 OR list_min(embedding) < 0)
)
SELECT a.id AS product_id, b.id AS other_id,
       round(0.7::DOUBLE * list_cosine_similarity(a.vector, b.vector)
             + 0.3::DOUBLE * coalesce(likeness, 0), 9) AS hybrid_score
FROM products a
JOIN products b ON a.id < b.id
LEFT JOIN ${text_likeness} ON text = a.part_number AND other_text = b.part_number
WHERE hybrid_score >= 0.85
