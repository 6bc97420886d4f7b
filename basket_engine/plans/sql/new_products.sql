-- Ten products that a shopper never bought: first those most similar to their
-- purchases, then the ones with most buyers.
WITH similar_products AS ({{similar_products}}
), known AS (
  SELECT DISTINCT o.user_id, l.product_id
  FROM order_products__prior l JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
), scores AS (
  SELECT k.user_id, s.similar_product_id AS product_id, round(sum(s.similarity), 9) AS score
  FROM known k JOIN similar_products s USING (product_id) GROUP BY ALL
), buyers AS (
  SELECT product_id, count(*) AS n FROM known GROUP BY product_id
), candidates AS (
  SELECT u.user_id, b.product_id, coalesce(s.score, 0) AS score, b.n
  FROM (SELECT DISTINCT user_id FROM shop_orders) u CROSS JOIN buyers b
  LEFT JOIN scores s ON s.user_id = u.user_id AND s.product_id = b.product_id
  WHERE NOT EXISTS (FROM known k WHERE k.user_id = u.user_id AND k.product_id = b.product_id)
)
SELECT user_id, product_id,
       CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY score DESC, CASE WHEN score = 0 THEN n END DESC, product_id) AS INTEGER) AS rank,
       CASE WHEN score > 0 THEN 'similar' ELSE 'popular' END AS source, score
FROM candidates QUALIFY rank <= 10
