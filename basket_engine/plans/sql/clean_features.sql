-- The feature table over the input rows that fail no value check of their contract.
WITH shop_orders AS (
  SELECT * FROM main.shop_orders
  WHERE order_id > 0 AND user_id > 0 AND eval_set IN ('prior', 'train', 'test')
    AND order_number BETWEEN 1 AND 100 AND order_dow BETWEEN 0 AND 6
    AND order_hour_of_day BETWEEN 0 AND 23
    AND (days_since_prior_order IS NULL OR isnan(days_since_prior_order)
         OR days_since_prior_order BETWEEN 0 AND 30)
    AND order_id NOT IN (SELECT order_id FROM main.shop_orders WHERE order_id IS NOT NULL
                           GROUP BY order_id HAVING count(*) > 1)
), products AS (
  SELECT * FROM main.products
  WHERE product_id > 0 AND length(product_name) BETWEEN 1 AND 200 AND aisle_id > 0 AND department_id > 0
    AND product_id NOT IN (SELECT product_id FROM main.products WHERE product_id IS NOT NULL
                           GROUP BY product_id HAVING count(*) > 1)
), order_products__prior AS (
  SELECT * FROM main.order_products__prior
  WHERE order_id > 0 AND product_id > 0 AND add_to_cart_order BETWEEN 1 AND 80 AND reordered IN (0, 1)
), order_products__train AS (
  SELECT * FROM main.order_products__train
  WHERE order_id > 0 AND product_id > 0 AND add_to_cart_order BETWEEN 1 AND 80 AND reordered IN (0, 1)
)
SELECT * FROM ({{feature_table}})
