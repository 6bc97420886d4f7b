-- F1 of formula-score predictions at 0.5 (score >= 0.5 is positive).
WITH s AS ({{formula_scores}}),
t AS (SELECT CAST(count(*) FILTER (WHERE score >= 0.5 AND y = 1) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE score >= 0.5 AND y <> 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE score < 0.5 AND y = 1) AS BIGINT) AS fn FROM s)
SELECT tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END::DOUBLE AS f1_at_threshold
FROM t
