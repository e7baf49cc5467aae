-- Every line item once, with the empty region for one that names none.
SELECT DISTINCT *, coalesce(delivery_region, '') AS region FROM request_items
