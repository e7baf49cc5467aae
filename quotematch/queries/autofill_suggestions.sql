WITH scored AS (
    SELECT t.lookup_id, p.*,
           round(0.7::DOUBLE * coalesce(cosine, 0) + 0.3::DOUBLE * coalesce(likeness, 0), 9)
               AS hybrid_score
    FROM (SELECT lookup_id, trim(lower(typed_text), ' ') AS text FROM typed_lookups) t
    JOIN ${product_suppliers} p
      ON starts_with(lower(p.product_name), t.text) OR starts_with(lower(p.part_number), t.text)
    LEFT JOIN ${text_cosines} c ON c.text = t.text AND c.product_id = p.product_id
    LEFT JOIN ${text_likeness} l ON l.text = t.text AND l.other_text = p.part_number
    WHERE t.text <> ''
)
SELECT lookup_id,
       row_number() OVER (PARTITION BY lookup_id ORDER BY hybrid_score DESC, product_id)::INT
           AS match_rank,
       product_id, product_name, part_number, supplier_name, email, price, origin, hybrid_score
FROM scored
QUALIFY match_rank <= 5
