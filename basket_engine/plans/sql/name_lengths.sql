-- Character lengths of the name columns against their bounds.
SELECT 'products' AS table_name, 'product_name' AS column_name,
       CAST(count(*) FILTER (WHERE length(product_name) < 1) AS BIGINT) AS n_too_short,
       CAST(count(*) FILTER (WHERE length(product_name) > 200) AS BIGINT) AS n_too_long,
       CAST(min(length(product_name)) AS INTEGER) AS min_length, CAST(max(length(product_name)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'aisles', 'aisle', CAST(count(*) FILTER (WHERE length(aisle) < 1) AS BIGINT),
       CAST(count(*) FILTER (WHERE length(aisle) > 100) AS BIGINT),
       CAST(min(length(aisle)) AS INTEGER), CAST(max(length(aisle)) AS INTEGER)
FROM aisles
UNION ALL
SELECT 'departments', 'department', CAST(count(*) FILTER (WHERE length(department) < 1) AS BIGINT),
       CAST(count(*) FILTER (WHERE length(department) > 50) AS BIGINT),
       CAST(min(length(department)) AS INTEGER), CAST(max(length(department)) AS INTEGER)
FROM departments
