-- NULLs of every contract column and repeated values of the single-column keys.
WITH m AS ({{missing_values}}),
nn AS (
  SELECT 'shop_orders' AS table_name, 'days_since_prior_order' AS column_name,
         count(*) FILTER (WHERE days_since_prior_order IS NULL) AS n_null FROM shop_orders
  UNION ALL SELECT table_name, column_name, n_missing FROM m
  WHERE NOT (table_name = 'shop_orders' AND column_name = 'days_since_prior_order')
),
rep AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS n_repeated
  FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
  UNION ALL SELECT 'products', 'product_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
  UNION ALL SELECT 'aisles', 'aisle_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM aisles WHERE aisle_id IS NOT NULL GROUP BY aisle_id)
  UNION ALL SELECT 'departments', 'department_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM departments WHERE department_id IS NOT NULL GROUP BY department_id)
)
SELECT nn.table_name, nn.column_name, CAST(nn.n_null AS BIGINT) AS n_null, CAST(rep.n_repeated AS BIGINT) AS n_repeated,
       (nn.n_null > 0 AND NOT (nn.table_name = 'shop_orders' AND nn.column_name = 'days_since_prior_order'))
         OR coalesce(rep.n_repeated > 0, false) AS failed
FROM nn LEFT JOIN rep ON rep.table_name = nn.table_name AND rep.column_name = nn.column_name
