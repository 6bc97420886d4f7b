-- Formula-score predictions at 0.5; equality counts as positive.
WITH s AS ({{formula_scores}})
SELECT user_id, product_id, y, score, CAST(CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM s
