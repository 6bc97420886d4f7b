-- The labelled feature table: history pair statistics, recency, product
-- popularity over all shoppers, catalogue ids and the target-basket label,
-- for shoppers with a target order.
WITH h AS (
  SELECT o.user_id, o.order_number, o.days_since_prior_order,
         l.product_id, l.add_to_cart_order, l.reordered
  FROM order_products__prior l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
), pairs AS (
  SELECT user_id, product_id,
         count(*) AS times_bought,
         sum(reordered) AS times_reordered,
         max(order_number) AS last_prior_ordnum,
         avg(add_to_cart_order) AS avg_add_to_cart_pos,
         avg(CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END)
           AS avg_days_since_prior
  FROM h GROUP BY user_id, product_id
), users AS (
  SELECT user_id, max(order_number) AS max_prior_ordnum
  FROM shop_orders WHERE eval_set = 'prior' GROUP BY user_id
), pop AS (
  SELECT product_id, count(*) AS prod_cnt, count(DISTINCT user_id) AS prod_users,
         avg(reordered) AS prod_avg_reorder_rate
  FROM h GROUP BY product_id
), labels AS (
  SELECT DISTINCT o.user_id, l.product_id
  FROM order_products__train l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'train'
)
SELECT p.user_id, p.product_id,
       CAST(CASE WHEN lb.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS y,
       CAST(p.times_bought AS BIGINT) AS times_bought,
       CAST(p.times_reordered AS BIGINT) AS times_reordered,
       CASE WHEN p.times_bought > 1 THEN p.times_reordered::DOUBLE / (p.times_bought - 1)
            ELSE 0.0 END AS user_prod_reorder_rate,
       p.last_prior_ordnum,
       u.max_prior_ordnum - p.last_prior_ordnum AS orders_since_last,
       p.avg_add_to_cart_pos::DOUBLE AS avg_add_to_cart_pos,
       p.avg_days_since_prior::DOUBLE AS avg_days_since_prior,
       CAST(pop.prod_cnt AS BIGINT) AS prod_cnt,
       CAST(pop.prod_users AS BIGINT) AS prod_users,
       pop.prod_avg_reorder_rate::DOUBLE AS prod_avg_reorder_rate,
       c.aisle_id, c.department_id
FROM pairs p
JOIN users u ON u.user_id = p.user_id
JOIN pop ON pop.product_id = p.product_id
LEFT JOIN labels lb ON lb.user_id = p.user_id AND lb.product_id = p.product_id
LEFT JOIN products c ON c.product_id = p.product_id
WHERE p.user_id IN (SELECT user_id FROM shop_orders WHERE eval_set = 'train')
