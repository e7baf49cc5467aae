WITH demand AS (
    SELECT regexp_replace(lower(part_number), '[^\p{L}\p{N}]', '', 'g') AS part_code,
           date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month_start,
           count(*) AS item_count, count(DISTINCT message_id) AS request_count,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS total_quantity
    FROM ${distinct_items} GROUP BY ALL
)
SELECT *, EXISTS (
    FROM supplier_products
    WHERE regexp_replace(lower(part_number), '[^\p{L}\p{N}]', '', 'g') = part_code
) AS in_catalog
FROM demand WHERE part_code <> ''
