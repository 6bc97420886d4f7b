-- Shoppers whose order numbers do not run 1..count, with the failing share.
WITH u AS (
  SELECT user_id, min(order_number) AS min_order_number, max(order_number) AS max_order_number,
         CAST(count(*) AS BIGINT) AS n_orders
  FROM shop_orders GROUP BY user_id
), b AS (SELECT *, min_order_number <> 1 OR max_order_number <> n_orders AS bad FROM u)
SELECT user_id, min_order_number, max_order_number, n_orders,
       (SELECT 100.0 * count(*) FILTER (WHERE bad) / count(*) FROM b) AS pct_failing_users
FROM b WHERE bad
