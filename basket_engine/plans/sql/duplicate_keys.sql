-- Rows whose key value occurs more than once, every member counted.
WITH g AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders GROUP BY order_id
  UNION ALL SELECT 'products', count(*) FROM products GROUP BY product_id
  UNION ALL SELECT 'aisles', count(*) FROM aisles GROUP BY aisle_id
  UNION ALL SELECT 'departments', count(*) FROM departments GROUP BY department_id
  UNION ALL SELECT 'order_products__prior', count(*) FROM order_products__prior GROUP BY order_id, product_id
  UNION ALL SELECT 'order_products__train', count(*) FROM order_products__train GROUP BY order_id, product_id
), t AS (
  SELECT table_name, CAST(sum(n) AS BIGINT) AS n_rows,
         CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_duplicate_rows
  FROM g GROUP BY table_name
)
SELECT table_name, n_rows, n_duplicate_rows, 100.0 * n_duplicate_rows / n_rows AS pct_duplicate,
       100.0 * n_duplicate_rows / n_rows > 5 AS violation
FROM t
