-- Balanced class weights: rows over twice the class size.
WITH f AS ({{feature_table}})
SELECT y, CAST(count(*) AS BIGINT) AS n, (SELECT count(*) FROM f)::DOUBLE / (2.0 * count(*)) AS weight
FROM f GROUP BY y
