SELECT i.item_id,
       CASE WHEN hybrid_score >= 0.9 THEN 'auto'
            WHEN hybrid_score IS NOT NULL THEN 'review'
            ELSE 'none' END AS decision,
       product_id, hybrid_score
FROM ${distinct_items} i LEFT JOIN ${ranked_matches} m ON m.item_id = i.item_id AND match_rank = 1
