-- Enough rows and both classes to fit.
WITH f AS ({{feature_table}})
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT y) AS BIGINT) AS n_classes,
       count(*) >= 100 AND count(DISTINCT y) = 2 AS passed
FROM f
