SELECT id AS product_id, max(id) OVER offer AS latest_id, count(*) OVER offer AS copies,
       id < max(id) OVER offer AS superseded
FROM supplier_products
WINDOW offer AS (PARTITION BY supplier_id, name, coalesce(part_number, ''), origin)
QUALIFY copies > 1
