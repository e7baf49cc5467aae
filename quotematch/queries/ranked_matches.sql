-- Every item's five best pairs, with all columns of the pair, the product and its supplier.
SELECT *, round(hybrid_score::DECIMAL(18, 9), 4)::DOUBLE AS score,
       row_number() OVER (PARTITION BY item_id ORDER BY hybrid_score DESC, product_id)::INT
           AS match_rank
FROM ${score_threshold} JOIN ${product_suppliers} USING (product_id)
QUALIFY match_rank <= 5
