-- History lines per department of the purchased product.
WITH h AS (
  SELECT o.user_id, l.product_id, l.reordered, p.department_id
  FROM order_products__prior l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
  LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT h.department_id, d.department,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT h.user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT h.product_id) AS BIGINT) AS n_products,
       avg(h.reordered)::DOUBLE AS reorder_rate,
       count(*)::DOUBLE / (SELECT count(*) FROM h) AS share_of_lines
FROM h LEFT JOIN departments d ON d.department_id = h.department_id
GROUP BY h.department_id, d.department
