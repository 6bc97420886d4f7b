-- Every failing contract check of the six inputs with its failing-row count.
WITH checks AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS n_failed FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_id', 'range', count(*) FILTER (WHERE order_id <= 0) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
  UNION ALL SELECT 'shop_orders', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'user_id', 'range', count(*) FILTER (WHERE user_id <= 0) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'eval_set', 'not_null', count(*) FILTER (WHERE eval_set IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'eval_set', 'allowed_values', count(*) FILTER (WHERE eval_set NOT IN ('prior', 'train', 'test')) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_number', 'not_null', count(*) FILTER (WHERE order_number IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_number', 'range', count(*) FILTER (WHERE order_number < 1 OR order_number > 100) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_dow', 'not_null', count(*) FILTER (WHERE order_dow IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_dow', 'range', count(*) FILTER (WHERE order_dow < 0 OR order_dow > 6) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_hour_of_day', 'not_null', count(*) FILTER (WHERE order_hour_of_day IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_hour_of_day', 'range', count(*) FILTER (WHERE order_hour_of_day < 0 OR order_hour_of_day > 23) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'days_since_prior_order', 'range', count(*) FILTER (WHERE NOT isnan(days_since_prior_order) AND (days_since_prior_order < 0 OR days_since_prior_order > 30)) FROM shop_orders
  UNION ALL SELECT 'products', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM products
  UNION ALL SELECT 'products', 'product_id', 'range', count(*) FILTER (WHERE product_id <= 0) FROM products
  UNION ALL SELECT 'products', 'product_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
  UNION ALL SELECT 'products', 'product_name', 'not_null', count(*) FILTER (WHERE product_name IS NULL) FROM products
  UNION ALL SELECT 'products', 'product_name', 'length', count(*) FILTER (WHERE length(product_name) < 1 OR length(product_name) > 200) FROM products
  UNION ALL SELECT 'products', 'aisle_id', 'not_null', count(*) FILTER (WHERE aisle_id IS NULL) FROM products
  UNION ALL SELECT 'products', 'aisle_id', 'range', count(*) FILTER (WHERE aisle_id <= 0) FROM products
  UNION ALL SELECT 'products', 'department_id', 'not_null', count(*) FILTER (WHERE department_id IS NULL) FROM products
  UNION ALL SELECT 'products', 'department_id', 'range', count(*) FILTER (WHERE department_id <= 0) FROM products
  UNION ALL SELECT 'aisles', 'aisle_id', 'not_null', count(*) FILTER (WHERE aisle_id IS NULL) FROM aisles
  UNION ALL SELECT 'aisles', 'aisle_id', 'range', count(*) FILTER (WHERE aisle_id <= 0) FROM aisles
  UNION ALL SELECT 'aisles', 'aisle_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM aisles WHERE aisle_id IS NOT NULL GROUP BY aisle_id)
  UNION ALL SELECT 'aisles', 'aisle', 'not_null', count(*) FILTER (WHERE aisle IS NULL) FROM aisles
  UNION ALL SELECT 'aisles', 'aisle', 'length', count(*) FILTER (WHERE length(aisle) < 1 OR length(aisle) > 100) FROM aisles
  UNION ALL SELECT 'departments', 'department_id', 'not_null', count(*) FILTER (WHERE department_id IS NULL) FROM departments
  UNION ALL SELECT 'departments', 'department_id', 'range', count(*) FILTER (WHERE department_id <= 0) FROM departments
  UNION ALL SELECT 'departments', 'department_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM departments WHERE department_id IS NOT NULL GROUP BY department_id)
  UNION ALL SELECT 'departments', 'department', 'not_null', count(*) FILTER (WHERE department IS NULL) FROM departments
  UNION ALL SELECT 'departments', 'department', 'length', count(*) FILTER (WHERE length(department) < 1 OR length(department) > 50) FROM departments
  UNION ALL SELECT 'order_products__prior', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'order_id', 'range', count(*) FILTER (WHERE order_id <= 0) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'product_id', 'range', count(*) FILTER (WHERE product_id <= 0) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'add_to_cart_order', 'not_null', count(*) FILTER (WHERE add_to_cart_order IS NULL) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'add_to_cart_order', 'range', count(*) FILTER (WHERE add_to_cart_order < 1 OR add_to_cart_order > 80) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'reordered', 'not_null', count(*) FILTER (WHERE reordered IS NULL) FROM order_products__prior
  UNION ALL SELECT 'order_products__prior', 'reordered', 'allowed_values', count(*) FILTER (WHERE reordered NOT IN (0, 1)) FROM order_products__prior
  UNION ALL SELECT 'order_products__train', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'order_id', 'range', count(*) FILTER (WHERE order_id <= 0) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'product_id', 'range', count(*) FILTER (WHERE product_id <= 0) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'add_to_cart_order', 'not_null', count(*) FILTER (WHERE add_to_cart_order IS NULL) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'add_to_cart_order', 'range', count(*) FILTER (WHERE add_to_cart_order < 1 OR add_to_cart_order > 80) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'reordered', 'not_null', count(*) FILTER (WHERE reordered IS NULL) FROM order_products__train
  UNION ALL SELECT 'order_products__train', 'reordered', 'allowed_values', count(*) FILTER (WHERE reordered NOT IN (0, 1)) FROM order_products__train
)
SELECT table_name, column_name, check_name, CAST(n_failed AS BIGINT) AS n_failed
FROM checks WHERE n_failed > 0
