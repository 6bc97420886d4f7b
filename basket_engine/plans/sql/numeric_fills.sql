-- Mean and most frequent value (the smallest of equally frequent ones) of every
-- numeric feature column, and how many missing values they fill.
WITH f AS ({{feature_table}}
), long AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (user_id, product_id, y))::DOUBLE FROM f)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), counted AS (
  SELECT column_name, v, count(*) AS n FROM long WHERE NOT isnan(v) GROUP BY ALL
), fills AS (
  SELECT column_name, sum(v * n) / sum(n) AS mean, arg_min(v, (-n, v)) AS most_frequent, sum(n) AS present
  FROM counted GROUP BY column_name
)
SELECT column_name, s.strategy AS strategy, s.fill AS fill_value,
       CAST(CASE WHEN present IS NULL THEN 0 ELSE (SELECT count(*) FROM f) - present END AS BIGINT) AS n_filled
FROM ({{feature_roles}}) AS roles LEFT JOIN fills USING (column_name),
     LATERAL (SELECT unnest([{'strategy': 'mean', 'fill': mean},
                             {'strategy': 'most_frequent', 'fill': most_frequent}]) AS s)
WHERE roles.role = 'numeric'
