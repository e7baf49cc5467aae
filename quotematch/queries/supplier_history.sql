SELECT s.id AS supplier_id, count(*) FILTER (r.accepted) AS accepted, count(r.accepted) AS decided,
       (count(*) FILTER (r.accepted) + 1) / (count(r.accepted) + 2) AS history_score
FROM suppliers s
LEFT JOIN supplier_products p ON p.supplier_id = s.id
LEFT JOIN match_reviews r ON r.product_id = p.id
GROUP BY s.id
