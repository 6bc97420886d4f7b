-- Top-10 formula-scored products per shopper with catalogue names.
WITH t AS ({{top_k_per_user}})
SELECT t.user_id, t.product_id, t.rank, t.score, p.product_name, a.aisle, d.department
FROM t LEFT JOIN products p ON p.product_id = t.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id
