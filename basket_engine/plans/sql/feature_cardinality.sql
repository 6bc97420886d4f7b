-- Distinct non-missing values of every feature-table column.
WITH f AS ({{feature_table}})
SELECT 'user_id' AS column_name, CAST(count(DISTINCT user_id) AS BIGINT) AS n_distinct FROM f
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM f
UNION ALL SELECT 'y', count(DISTINCT y) FROM f
UNION ALL SELECT 'times_bought', count(DISTINCT times_bought) FROM f
UNION ALL SELECT 'times_reordered', count(DISTINCT times_reordered) FROM f
UNION ALL SELECT 'user_prod_reorder_rate', count(DISTINCT user_prod_reorder_rate) FILTER (WHERE NOT isnan(user_prod_reorder_rate)) FROM f
UNION ALL SELECT 'last_prior_ordnum', count(DISTINCT last_prior_ordnum) FROM f
UNION ALL SELECT 'orders_since_last', count(DISTINCT orders_since_last) FROM f
UNION ALL SELECT 'avg_add_to_cart_pos', count(DISTINCT avg_add_to_cart_pos) FILTER (WHERE NOT isnan(avg_add_to_cart_pos)) FROM f
UNION ALL SELECT 'avg_days_since_prior', count(DISTINCT avg_days_since_prior) FILTER (WHERE NOT isnan(avg_days_since_prior)) FROM f
UNION ALL SELECT 'prod_cnt', count(DISTINCT prod_cnt) FROM f
UNION ALL SELECT 'prod_users', count(DISTINCT prod_users) FROM f
UNION ALL SELECT 'prod_avg_reorder_rate', count(DISTINCT prod_avg_reorder_rate) FILTER (WHERE NOT isnan(prod_avg_reorder_rate)) FROM f
UNION ALL SELECT 'aisle_id', count(DISTINCT aisle_id) FROM f
UNION ALL SELECT 'department_id', count(DISTINCT department_id) FROM f
