WITH nested AS (
    SELECT item_id, list(
        struct_pack(product_id, product_name, part_number, supplier_name, email, origin, price, score)
        ORDER BY match_rank
    ) AS found
    FROM ${ranked_matches} GROUP BY item_id
)
SELECT item_id, message_id, name AS line_item, coalesce(len(found), 0)::INT AS match_count,
       coalesce(found, []) AS matches
FROM ${distinct_items} LEFT JOIN nested USING (item_id)
