-- Row count of each input against its expected range.
WITH c AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n_rows, 1000 AS min_rows, 5000000 AS max_rows FROM shop_orders
  UNION ALL SELECT 'order_products__prior', count(*), 10000, 50000000 FROM order_products__prior
  UNION ALL SELECT 'order_products__train', count(*), 1000, 5000000 FROM order_products__train
  UNION ALL SELECT 'products', count(*), 1000, 100000 FROM products
  UNION ALL SELECT 'aisles', count(*), 50, 500 FROM aisles
  UNION ALL SELECT 'departments', count(*), 5, 50 FROM departments
)
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(min_rows AS BIGINT) AS min_rows,
       CAST(max_rows AS BIGINT) AS max_rows,
       CASE WHEN n_rows < min_rows THEN 'too_few_rows' WHEN n_rows > max_rows THEN 'too_many_rows' ELSE 'ok' END AS status,
       CASE WHEN n_rows < min_rows THEN 'high' WHEN n_rows > max_rows THEN 'medium' END AS severity
FROM c
