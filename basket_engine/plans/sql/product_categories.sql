-- Catalogue products with aisle and department names (NULL when unknown).
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM products p
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id
