SELECT s.id AS supplier_id, count(DISTINCT m.item_id) AS matched_items,
       count(DISTINCT i.message_id) AS matched_requests,
       count(DISTINCT m.product_id) AS matched_products,
       count(*) FILTER (m.match_rank = 1) AS first_places
FROM suppliers s
LEFT JOIN ${ranked_matches} m ON m.supplier_id = s.id
LEFT JOIN ${distinct_items} i ON i.item_id = m.item_id
GROUP BY s.id
