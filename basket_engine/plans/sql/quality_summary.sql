-- Totals of the quality suite's violations and the pass/fail verdict.
WITH v AS ({{quality_violations}})
SELECT CAST(count(*) AS BIGINT) AS n_violations,
       CAST(count(*) FILTER (WHERE severity = 'high') AS BIGINT) AS n_high,
       CAST(count(*) FILTER (WHERE severity = 'medium') AS BIGINT) AS n_medium,
       CAST(6 AS BIGINT) AS n_datasets,
       CASE WHEN count(*) FILTER (WHERE severity = 'high') > 0 THEN 'fail' ELSE 'pass' END AS status
FROM v
