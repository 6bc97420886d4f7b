-- Highest history order number per shopper, empty baskets included.
SELECT user_id, max(order_number) AS max_prior_ordnum
FROM shop_orders WHERE eval_set = 'prior' GROUP BY user_id
