-- Precision, recall and F1 of formula-score predictions at 0.05, 0.10, ..., 0.95.
WITH s AS ({{formula_scores}}),
ts AS (SELECT CAST(CAST(range * 5 AS DECIMAL(4, 0)) / 100 AS DOUBLE) AS threshold FROM range(1, 20)),
c AS (SELECT ts.threshold,
             CAST(count(*) FILTER (WHERE s.score >= ts.threshold AND s.y = 1) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE s.score >= ts.threshold AND s.y <> 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE s.score < ts.threshold AND s.y = 1) AS BIGINT) AS fn
      FROM ts, s GROUP BY ts.threshold)
SELECT threshold, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END::DOUBLE AS f1
FROM c
