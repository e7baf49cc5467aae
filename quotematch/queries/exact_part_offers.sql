WITH wanted AS (
    SELECT *, regexp_replace(lower(part_number), '[^\p{L}\p{N}]', '', 'g') AS code
    FROM ${distinct_items}
),
offered AS (
    SELECT *, regexp_replace(lower(part_number), '[^\p{L}\p{N}]', '', 'g') AS code,
           isfinite(price) AND price > 0 AS usable
    FROM supplier_products
)
SELECT item_id, count(id) AS offer_count,
       first(id ORDER BY price, id) FILTER (usable) AS cheapest_product_id,
       min(price) FILTER (usable) AS cheapest_price
FROM wanted w LEFT JOIN offered o ON o.code = w.code AND w.code <> '' AND w.region IN ('', o.origin)
GROUP BY item_id
