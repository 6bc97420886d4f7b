-- Order-F1 and mean hits of the formula score for k = 1..20.
WITH s AS ({{formula_scores}}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM s),
u AS (SELECT user_id, count(*) AS n_candidates, sum(y) AS n_positives FROM s GROUP BY user_id),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 21)),
h AS (SELECT u.user_id, ks.k, u.n_candidates, u.n_positives,
             (SELECT coalesce(sum(r.y), 0) FROM r WHERE r.user_id = u.user_id AND r.rank <= ks.k) AS hits
      FROM u, ks)
SELECT k,
       avg(CASE WHEN n_positives > 0 THEN 2.0 * hits / (least(k, n_candidates) + n_positives) ELSE 0.0 END)::DOUBLE
         AS order_f1_topk,
       avg(hits)::DOUBLE AS mean_hits
FROM h GROUP BY k
