-- Disallowed values of eval_set and reordered with their row counts.
SELECT 'shop_orders' AS table_name, 'eval_set' AS column_name, eval_set AS value, CAST(count(*) AS BIGINT) AS n
FROM shop_orders WHERE eval_set IS NOT NULL AND eval_set NOT IN ('prior', 'train', 'test') GROUP BY eval_set
UNION ALL
SELECT 'order_products__prior', 'reordered', CAST(reordered AS VARCHAR), CAST(count(*) AS BIGINT)
FROM order_products__prior WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1) GROUP BY reordered
UNION ALL
SELECT 'order_products__train', 'reordered', CAST(reordered AS VARCHAR), CAST(count(*) AS BIGINT)
FROM order_products__train WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1) GROUP BY reordered
