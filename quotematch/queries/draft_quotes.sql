WITH prices AS (
    SELECT item_id, arg_min(price, match_rank)::DOUBLE AS best, min(price)::DOUBLE AS cheapest
    FROM ${ranked_matches} WHERE isfinite(price) AND price > 0 GROUP BY item_id
)
SELECT message_id, count(*) AS item_count, count(best) AS priced_items,
       coalesce(sum(quantity * best), 0) AS best_total,
       coalesce(sum(quantity * cheapest), 0) AS cheapest_total,
       count(best) = count(*) AS complete
FROM ${distinct_items} i LEFT JOIN prices p ON p.item_id = i.item_id AND i.quantity > 0
GROUP BY message_id
