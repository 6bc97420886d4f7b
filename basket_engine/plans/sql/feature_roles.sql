-- Role of every feature column: categorical by name, or non-double under 50 values.
WITH c AS ({{feature_cardinality}})
SELECT column_name,
       CASE WHEN column_name IN ('aisle_id', 'department_id', 'user_prod_reorder_rate') THEN 'categorical'
            WHEN column_name NOT IN ('avg_add_to_cart_pos', 'avg_days_since_prior', 'prod_avg_reorder_rate')
                 AND n_distinct < 50 THEN 'categorical'
            ELSE 'numeric' END AS role,
       n_distinct
FROM c WHERE column_name NOT IN ('user_id', 'product_id', 'y')
