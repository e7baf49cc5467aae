SELECT item_id, match_rank, product_id, product_name, part_number, supplier_name, email, origin,
       price, score, vector_similarity, pn_score
FROM ${ranked_matches}
