-- Products in each shopper's target basket, y = 1.
SELECT DISTINCT o.user_id, l.product_id, CAST(1 AS INTEGER) AS y
FROM order_products__train l
JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'train'
