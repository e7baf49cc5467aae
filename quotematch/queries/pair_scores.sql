-- Both components and the hybrid score of every item and product that have a cosine.
SELECT i.item_id, i.region, p.id AS product_id, p.origin, p.supplier_id,
       c.cosine AS vector_similarity,
       CASE WHEN i.part_number IS NULL THEN 0
            WHEN p.part_number IS NOT NULL THEN coalesce(l.likeness, 0) END AS pn_score,
       round(0.7::DOUBLE * vector_similarity + 0.3::DOUBLE * pn_score, 9) AS hybrid_score
FROM ${distinct_items} i
JOIN ${text_cosines} c ON c.text = i.name
JOIN supplier_products p ON p.id = c.product_id
LEFT JOIN ${text_likeness} l ON l.text = i.part_number AND l.other_text = p.part_number
