-- Per product over all history lines: lines, distinct buyers, mean reorder flag.
SELECT l.product_id,
       CAST(count(*) AS BIGINT) AS prod_cnt,
       CAST(count(DISTINCT o.user_id) AS BIGINT) AS prod_users,
       avg(l.reordered)::DOUBLE AS prod_avg_reorder_rate
FROM order_products__prior l
JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
GROUP BY l.product_id
