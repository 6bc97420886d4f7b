-- Per (user, product) statistics of the history lines.
WITH h AS (
  SELECT o.user_id, o.order_number, o.days_since_prior_order,
         l.product_id, l.add_to_cart_order, l.reordered
  FROM order_products__prior l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
)
SELECT user_id, product_id,
       CAST(count(*) AS BIGINT) AS times_bought,
       CAST(sum(reordered) AS BIGINT) AS times_reordered,
       CASE WHEN count(*) > 1 THEN sum(reordered)::DOUBLE / (count(*) - 1) ELSE 0.0 END
         AS user_prod_reorder_rate,
       max(order_number) AS last_prior_ordnum,
       avg(add_to_cart_order)::DOUBLE AS avg_add_to_cart_pos,
       avg(CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END)::DOUBLE
         AS avg_days_since_prior
FROM h GROUP BY user_id, product_id
