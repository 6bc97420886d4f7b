-- Mean per-shopper F1 of the top-10 formula-scored baskets.
WITH p AS ({{order_f1_per_user}})
SELECT avg(f1)::DOUBLE AS order_f1_topk, CAST(count(*) AS BIGINT) AS n_users FROM p
