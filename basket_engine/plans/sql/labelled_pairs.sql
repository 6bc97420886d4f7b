-- History pairs of shoppers with a target order, labelled by the target basket.
WITH c AS (
  SELECT DISTINCT o.user_id, l.product_id
  FROM order_products__prior l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
), t AS (
  SELECT DISTINCT o.user_id, l.product_id
  FROM order_products__train l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'train'
)
SELECT c.user_id, c.product_id,
       CAST(CASE WHEN t.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS y
FROM c LEFT JOIN t ON c.user_id = t.user_id AND c.product_id = t.product_id
WHERE c.user_id IN (SELECT user_id FROM shop_orders WHERE eval_set = 'train')
