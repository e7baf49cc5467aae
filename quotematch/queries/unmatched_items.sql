SELECT item_id, message_id,
       CASE WHEN v.norm IS NULL THEN 'no_vector'
            WHEN product_count = 0 THEN 'no_candidates'
            ELSE 'below_threshold' END AS reason
FROM ${distinct_items} i
JOIN ${region_candidates} USING (item_id)
LEFT JOIN ${text_vectors} v ON v.text = i.name
WHERE item_id NOT IN (SELECT item_id FROM ${score_threshold})
