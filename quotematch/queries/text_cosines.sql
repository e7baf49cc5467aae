-- The cosine of every text with every product, where both have a direction.
WITH products AS (
    SELECT id, embedding::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM supplier_products WHERE embedding IS NOT NULL
)
SELECT t.text, p.id AS product_id, list_dot_product(t.vector, p.vector) / (t.norm * p.norm) AS cosine
FROM ${text_vectors} t JOIN products p ON t.norm * p.norm > 0
