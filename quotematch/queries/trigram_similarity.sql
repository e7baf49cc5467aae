SELECT item_id, product_id, pn_score FROM ${hybrid_score}
