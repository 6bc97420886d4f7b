-- Values outside the inclusive bounds of the bounded input columns, with extremes.
WITH v AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, order_id::DOUBLE AS x, 0.0 AS lo, true AS strict_lo, NULL::DOUBLE AS hi FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'user_id', user_id, 0, true, NULL FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_number', order_number, 1, false, 100 FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_dow', order_dow, 0, false, 6 FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_hour_of_day', order_hour_of_day, 0, false, 23 FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'days_since_prior_order', days_since_prior_order, 0, false, 30 FROM shop_orders
  UNION ALL SELECT 'products', 'product_id', product_id, 0, true, NULL FROM products
  UNION ALL SELECT 'products', 'aisle_id', aisle_id, 0, true, NULL FROM products
  UNION ALL SELECT 'products', 'department_id', department_id, 0, true, NULL FROM products
  UNION ALL SELECT 'aisles', 'aisle_id', aisle_id, 0, true, NULL FROM aisles
  UNION ALL SELECT 'departments', 'department_id', department_id, 0, true, NULL FROM departments
  UNION ALL SELECT 'order_products__prior', 'order_id', order_id, 0, true, NULL FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'product_id', product_id, 0, true, NULL FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'add_to_cart_order', add_to_cart_order, 1, false, 80 FROM order_products__prior
  UNION ALL SELECT 'order_products__train', 'order_id', order_id, 0, true, NULL FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'product_id', product_id, 0, true, NULL FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'add_to_cart_order', add_to_cart_order, 1, false, 80 FROM order_products__train
), p AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x))
SELECT table_name, column_name,
       CAST(count(*) FILTER (WHERE (strict_lo AND x <= lo) OR (NOT strict_lo AND x < lo)) AS BIGINT) AS n_below,
       CASE WHEN max(hi) IS NULL THEN NULL ELSE CAST(count(*) FILTER (WHERE x > hi) AS BIGINT) END AS n_above,
       min(x) AS min_value, max(x) AS max_value
FROM p GROUP BY table_name, column_name
