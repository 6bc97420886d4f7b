-- The advisory quality suite's violations: row counts, duplicate keys,
-- missing values, order sequences and orphan target lines.
WITH rc AS ({{row_counts}}),
dk AS ({{duplicate_keys}}),
nr AS ({{null_rates}}),
sq AS (SELECT 100.0 * count(*) FILTER (WHERE min_o <> 1 OR max_o <> n) / count(*) AS value
       FROM (SELECT min(order_number) AS min_o, max(order_number) AS max_o, count(*) AS n
             FROM shop_orders GROUP BY user_id)),
oo AS ({{order_orphans}})
SELECT 'row_count' AS "check", table_name AS dataset, NULL::VARCHAR AS column_name,
       n_rows::DOUBLE AS value, severity FROM rc WHERE severity IS NOT NULL
UNION ALL
SELECT 'duplicate', table_name, NULL, pct_duplicate, 'medium' FROM dk WHERE violation
UNION ALL
SELECT 'null_rate', table_name, column_name, pct_missing, 'medium' FROM nr
WHERE violation AND table_name IN ('shop_orders', 'products')
UNION ALL
SELECT 'sequence', 'shop_orders', NULL, value, 'medium' FROM sq WHERE value > 10
UNION ALL
SELECT 'orphan', table_name, NULL, pct_orphan, severity FROM oo WHERE severity IS NOT NULL
