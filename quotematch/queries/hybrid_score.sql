WITH verdicts AS (
    SELECT item_id, product_id, count(*) FILTER (accepted) AS accepts,
           count(*) FILTER (NOT accepted) AS refusals
    FROM match_reviews GROUP BY ALL
)
SELECT v.*, round(c.cosine, 9) AS vector_similarity,
       CASE WHEN i.part_number IS NULL THEN 0
            WHEN p.part_number IS NOT NULL THEN coalesce(l.likeness, 0) END AS pn_score,
       round(0.7::DOUBLE * c.cosine + 0.3::DOUBLE * pn_score, 9) AS hybrid_score
FROM verdicts v
JOIN ${distinct_items} i ON i.item_id = v.item_id
JOIN supplier_products p ON p.id = v.product_id
LEFT JOIN ${text_cosines} c ON c.text = i.name AND c.product_id = p.id
LEFT JOIN ${text_likeness} l ON l.text = i.part_number AND l.other_text = p.part_number
