SELECT p.id AS product_id, p.name AS product_name, p.part_number, p.price, p.origin,
       p.supplier_id, s.name AS supplier_name, s.email
FROM supplier_products p JOIN suppliers s ON s.id = p.supplier_id
