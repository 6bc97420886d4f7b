-- Lines whose order is unknown, per line table; target lines graded at 1 percent.
WITH k AS (SELECT DISTINCT order_id FROM shop_orders),
p AS (SELECT count(*) AS n_lines, count(*) FILTER (WHERE k.order_id IS NULL) AS n_orphan_lines
      FROM order_products__prior l LEFT JOIN k ON k.order_id = l.order_id),
t AS (SELECT count(*) AS n_lines, count(*) FILTER (WHERE k.order_id IS NULL) AS n_orphan_lines
      FROM order_products__train l LEFT JOIN k ON k.order_id = l.order_id)
SELECT 'order_products__prior' AS table_name, CAST(n_lines AS BIGINT) AS n_lines,
       CAST(n_orphan_lines AS BIGINT) AS n_orphan_lines, 100.0 * n_orphan_lines / n_lines AS pct_orphan,
       NULL::VARCHAR AS severity
FROM p
UNION ALL
SELECT 'order_products__train', CAST(n_lines AS BIGINT), CAST(n_orphan_lines AS BIGINT),
       100.0 * n_orphan_lines / n_lines,
       CASE WHEN 100.0 * n_orphan_lines / n_lines > 1 THEN 'high' END
FROM t
