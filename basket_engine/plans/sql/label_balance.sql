-- Class balance of the feature table with label flags.
WITH f AS ({{feature_table}}),
c AS (SELECT y, CAST(count(*) AS BIGINT) AS n FROM f GROUP BY y)
SELECT y, n, n::DOUBLE / (SELECT count(*) FROM f) AS share,
       CASE WHEN y NOT IN (0, 1) OR y IS NULL THEN 'bad_label'
            WHEN y = 1 AND (n::DOUBLE / (SELECT count(*) FROM f) < 0.01 OR n::DOUBLE / (SELECT count(*) FROM f) > 0.99) THEN 'extreme_rate' END AS flag
FROM c
