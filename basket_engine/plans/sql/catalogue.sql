-- The product catalogue exactly as stored.
SELECT product_id, product_name, aisle_id, department_id FROM products
