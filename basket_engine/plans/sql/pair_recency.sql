-- Orders passed since each history pair was last bought.
WITH p AS (
  SELECT o.user_id, l.product_id, max(o.order_number) AS last_prior_ordnum
  FROM order_products__prior l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
  GROUP BY o.user_id, l.product_id
), u AS (
  SELECT user_id, max(order_number) AS max_prior_ordnum
  FROM shop_orders WHERE eval_set = 'prior' GROUP BY user_id
)
SELECT p.user_id, p.product_id, p.last_prior_ordnum, u.max_prior_ordnum,
       u.max_prior_ordnum - p.last_prior_ordnum AS orders_since_last
FROM p JOIN u ON p.user_id = u.user_id
