-- The feature table as it stood one, two and three history orders ago.
WITH aged AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS age
  FROM shop_orders WHERE eval_set = 'prior'
)
SELECT 1::INTEGER AS shift, * FROM (
  WITH shop_orders AS (
    SELECT * REPLACE (CASE WHEN age = 1 THEN 'train' ELSE 'prior' END AS eval_set) FROM aged WHERE age >= 1
  ), order_products__train AS (SELECT * FROM order_products__prior)
  SELECT * FROM ({{feature_table}}))
UNION ALL
SELECT 2::INTEGER AS shift, * FROM (
  WITH shop_orders AS (
    SELECT * REPLACE (CASE WHEN age = 2 THEN 'train' ELSE 'prior' END AS eval_set) FROM aged WHERE age >= 2
  ), order_products__train AS (SELECT * FROM order_products__prior)
  SELECT * FROM ({{feature_table}}))
UNION ALL
SELECT 3::INTEGER AS shift, * FROM (
  WITH shop_orders AS (
    SELECT * REPLACE (CASE WHEN age = 3 THEN 'train' ELSE 'prior' END AS eval_set) FROM aged WHERE age >= 3
  ), order_products__train AS (SELECT * FROM order_products__prior)
  SELECT * FROM ({{feature_table}}))
