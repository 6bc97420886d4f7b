-- Step-wise average precision of the formula score, tied scores grouped.
WITH s AS ({{formula_scores}}),
h AS (SELECT score, sum(y) AS pos, count(*) AS n FROM s GROUP BY score),
c AS (SELECT pos,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(n) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pred
      FROM h),
p AS (SELECT sum(pos) AS P FROM h)
SELECT CASE WHEN p.P > 0 THEN sum(c.pos::DOUBLE / p.P * (c.tp::DOUBLE / c.pred)) END AS pr_auc
FROM c, p GROUP BY p.P
