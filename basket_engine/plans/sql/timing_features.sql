-- When each shopper buys each product: days since the last purchase and between
-- purchases, share of all and of the last five orders, and of weekend purchases.
WITH dated AS (
  SELECT order_id, user_id, order_dow,
         sum(CASE WHEN isfinite(days_since_prior_order) THEN days_since_prior_order ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day,
         row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS age
  FROM shop_orders WHERE eval_set = 'prior'
), shoppers AS (
  SELECT user_id, count(*) AS n_orders, max_by(day, -age) AS last_day FROM dated GROUP BY user_id
), bought AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_products__prior l
)
SELECT d.user_id, b.product_id, any_value(s.last_day) - max_by(d.day, -d.age) AS days_since_last,
       CASE WHEN count(*) > 1 THEN (max_by(d.day, -d.age) - min_by(d.day, -d.age)) / (count(*) - 1) END
         AS mean_days_between,
       count(*) / any_value(s.n_orders) AS share_all,
       count(*) FILTER (WHERE d.age <= 5) / least(any_value(s.n_orders), 5) AS share_last_5,
       avg((d.order_dow IN (0, 6))::INTEGER) AS weekend_share
FROM bought b JOIN dated d USING (order_id) JOIN shoppers s ON s.user_id = d.user_id
GROUP BY d.user_id, b.product_id
