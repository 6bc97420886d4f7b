-- Distinct (user, product) pairs of the history lines.
SELECT DISTINCT o.user_id, l.product_id
FROM order_products__prior l
JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
