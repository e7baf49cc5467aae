SELECT item_id, count(product_id) AS product_count, count(DISTINCT supplier_id) AS supplier_count
FROM ${distinct_items} i LEFT JOIN ${product_suppliers} p ON i.region IN ('', p.origin)
GROUP BY item_id
