-- Each shopper's ten best formula-scored products, ties to the lower product.
WITH s AS ({{formula_scores}}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM s)
SELECT user_id, product_id, score, CAST(rank AS INTEGER) AS rank, y FROM r WHERE rank <= 10
