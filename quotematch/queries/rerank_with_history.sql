WITH boosted AS (
    SELECT item_id, product_id, history_score,
           round(hybrid_score + 0.1::DOUBLE * history_score, 9) AS boosted_score
    FROM ${score_threshold}
    JOIN ${product_suppliers} USING (product_id)
    JOIN ${supplier_history} USING (supplier_id)
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY boosted_score DESC, product_id)::INT
           AS match_rank,
       product_id, history_score, boosted_score
FROM boosted
QUALIFY match_rank <= 5
