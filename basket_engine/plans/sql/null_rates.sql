-- Missing rate of every input column against its limit, plus each table's mean rate.
WITH m AS ({{missing_values}}),
r AS (
  SELECT table_name, column_name, CAST(n_missing AS BIGINT) AS n_missing,
         100.0 * n_missing / n_rows AS pct_missing,
         CASE WHEN table_name = 'shop_orders' AND column_name = 'days_since_prior_order' THEN 50.0
              WHEN table_name IN ('shop_orders', 'products') THEN 0.0 END::DOUBLE AS limit_pct
  FROM m
)
SELECT table_name, column_name, n_missing, pct_missing, limit_pct,
       coalesce(pct_missing > limit_pct, false) AS violation FROM r
UNION ALL
SELECT table_name, '*', NULL::BIGINT, avg(pct_missing), NULL::DOUBLE, false FROM r GROUP BY table_name
