-- Extra copies of whole rows per input.
WITH t AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n_distinct
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'aisles', (SELECT count(*) FROM aisles), (SELECT count(*) FROM (SELECT DISTINCT * FROM aisles))
  UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM (SELECT DISTINCT * FROM departments))
  UNION ALL SELECT 'order_products__prior', (SELECT count(*) FROM order_products__prior), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_products__prior))
  UNION ALL SELECT 'order_products__train', (SELECT count(*) FROM order_products__train), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_products__train))
)
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - n_distinct AS BIGINT) AS n_extra_copies,
       100.0 * (n_rows - n_distinct) / n_rows AS pct_extra
FROM t
