-- Orders from one purchase of a product to the same shopper's next, with the
-- share of each distance and of all distances up to it.
WITH purchases AS (
  SELECT DISTINCT o.user_id, l.product_id, o.order_number
  FROM order_products__prior l JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
), steps AS (
  SELECT product_id, order_number - lag(order_number) OVER (
           PARTITION BY user_id, product_id ORDER BY order_number) AS orders_apart
  FROM purchases
), counted AS (
  SELECT product_id, orders_apart, count(*) AS n_repeats
  FROM steps WHERE orders_apart IS NOT NULL GROUP BY ALL
)
SELECT product_id, orders_apart, n_repeats,
       n_repeats / sum(n_repeats) OVER (PARTITION BY product_id) AS share,
       sum(n_repeats) OVER (PARTITION BY product_id ORDER BY orders_apart)
         / sum(n_repeats) OVER (PARTITION BY product_id) AS share_within
FROM counted
