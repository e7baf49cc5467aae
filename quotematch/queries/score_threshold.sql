SELECT item_id, product_id, vector_similarity, pn_score, hybrid_score
FROM ${pair_scores}
WHERE hybrid_score >= 0.6 AND region IN ('', origin) AND supplier_id IN (SELECT id FROM suppliers)
