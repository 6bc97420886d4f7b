-- Missing values (NULL, or NaN in a double column) per input column.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n_missing, count(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'shop_orders', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'eval_set', count(*) FILTER (WHERE eval_set IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_number', count(*) FILTER (WHERE order_number IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_dow', count(*) FILTER (WHERE order_dow IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_hour_of_day', count(*) FILTER (WHERE order_hour_of_day IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'days_since_prior_order', count(*) FILTER (WHERE days_since_prior_order IS NULL OR isnan(days_since_prior_order)), count(*) FROM shop_orders
UNION ALL SELECT 'order_products__prior', 'order_id', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM order_products__prior
UNION ALL SELECT 'order_products__prior', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM order_products__prior
UNION ALL SELECT 'order_products__prior', 'add_to_cart_order', count(*) FILTER (WHERE add_to_cart_order IS NULL), count(*) FROM order_products__prior
UNION ALL SELECT 'order_products__prior', 'reordered', count(*) FILTER (WHERE reordered IS NULL), count(*) FROM order_products__prior
UNION ALL SELECT 'order_products__train', 'order_id', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM order_products__train
UNION ALL SELECT 'order_products__train', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM order_products__train
UNION ALL SELECT 'order_products__train', 'add_to_cart_order', count(*) FILTER (WHERE add_to_cart_order IS NULL), count(*) FROM order_products__train
UNION ALL SELECT 'order_products__train', 'reordered', count(*) FILTER (WHERE reordered IS NULL), count(*) FROM order_products__train
UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM products
UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL), count(*) FROM products
UNION ALL SELECT 'products', 'aisle_id', count(*) FILTER (WHERE aisle_id IS NULL), count(*) FROM products
UNION ALL SELECT 'products', 'department_id', count(*) FILTER (WHERE department_id IS NULL), count(*) FROM products
UNION ALL SELECT 'aisles', 'aisle_id', count(*) FILTER (WHERE aisle_id IS NULL), count(*) FROM aisles
UNION ALL SELECT 'aisles', 'aisle', count(*) FILTER (WHERE aisle IS NULL), count(*) FROM aisles
UNION ALL SELECT 'departments', 'department_id', count(*) FILTER (WHERE department_id IS NULL), count(*) FROM departments
UNION ALL SELECT 'departments', 'department', count(*) FILTER (WHERE department IS NULL), count(*) FROM departments
