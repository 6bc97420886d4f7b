-- The ten products most often bought together with each product, by the share
-- of orders with either that hold both; at least five common orders.
WITH bought AS (
  SELECT DISTINCT l.order_id, l.product_id
  FROM order_products__prior l JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
), sizes AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS n_common
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 5
), alike AS (
  SELECT p.*, p.n_common::DOUBLE / (a.n + b.n - p.n_common) AS similarity
  FROM pairs p JOIN sizes a ON a.product_id = p.product_id
  JOIN sizes b ON b.product_id = p.similar_product_id
)
SELECT product_id, similar_product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id)
            AS INTEGER) AS rank,
       n_common, similarity
FROM alike QUALIFY rank <= 10
