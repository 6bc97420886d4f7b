-- Catalogue products whose aisle or department has no row.
SELECT 'unknown_aisle' AS "check",
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM aisles a WHERE a.aisle_id = p.aisle_id)) AS BIGINT) AS n_products,
       100.0 * count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM aisles a WHERE a.aisle_id = p.aisle_id)) / count(*) AS pct
FROM products p
UNION ALL
SELECT 'unknown_department',
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id)) AS BIGINT),
       100.0 * count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id)) / count(*)
FROM products p
