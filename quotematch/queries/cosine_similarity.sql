SELECT item_id, product_id, vector_similarity FROM ${hybrid_score}
