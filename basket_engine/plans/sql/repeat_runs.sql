-- Runs repeating a model and seed, and whether their ROC-AUC agrees.
WITH r AS ({{ingested_runs}})
SELECT model, seed, CAST(count(*) AS BIGINT) AS n_runs, max(roc_auc) - min(roc_auc) AS roc_spread,
       max(roc_auc) - min(roc_auc) <= 1e-10 AS reproducible
FROM r WHERE seed IS NOT NULL AND roc_auc IS NOT NULL
GROUP BY model, seed HAVING count(*) >= 2
