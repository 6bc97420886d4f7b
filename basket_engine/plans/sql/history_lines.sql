-- Every history line with its prior order's shopper, sequence and day gap.
SELECT o.user_id, l.order_id, o.order_number, o.days_since_prior_order,
       l.product_id, l.add_to_cart_order, l.reordered
FROM order_products__prior l
JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
