-- All the pairs of which approx_part_number_pairs may miss a few.
SELECT text AS part_number, other_text AS other_part_number, round(likeness, 9) AS pn_score
FROM ${text_likeness}
WHERE round(likeness, 9) >= 0.8 AND text < other_text
  AND text IN (SELECT part_number FROM supplier_products)
  AND other_text IN (SELECT part_number FROM supplier_products)
