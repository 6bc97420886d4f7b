-- Exact ROC-AUC of the formula score, ties counting one half.
WITH s AS ({{formula_scores}}),
h AS (SELECT score, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY score),
c AS (SELECT pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM h),
t AS (SELECT sum(pos * (below + neg / 2.0)) AS w, CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos,
             CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg FROM c)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN w::DOUBLE / (n_pos::DOUBLE * n_neg::DOUBLE) END AS roc_auc,
       n_pos, n_neg
FROM t
