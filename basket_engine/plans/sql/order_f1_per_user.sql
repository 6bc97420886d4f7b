-- Per shopper F1 of the top-10 formula-scored basket against the positives.
WITH s AS ({{formula_scores}}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM s),
u AS (SELECT user_id, CAST(count(*) AS BIGINT) AS n_candidates, CAST(sum(y) AS BIGINT) AS n_positives,
             CAST(sum(CASE WHEN rank <= 10 THEN y ELSE 0 END) AS BIGINT) AS hits
      FROM r GROUP BY user_id)
SELECT user_id, n_candidates, least(10, n_candidates)::BIGINT AS n_predicted, n_positives, hits,
       CASE WHEN n_positives > 0 THEN 2.0 * hits / (least(10, n_candidates) + n_positives) ELSE 0.0 END::DOUBLE AS f1
FROM u
