-- The four metrics of the formula score in one record, k = 10, threshold 0.5.
SELECT (SELECT roc_auc FROM ({{roc_auc}})) AS roc_auc,
       (SELECT pr_auc FROM ({{average_precision}})) AS pr_auc,
       (SELECT f1_at_threshold FROM ({{f1_at_threshold}})) AS f1_at_threshold,
       (SELECT order_f1_topk FROM ({{order_f1_at_k}})) AS order_f1_topk,
       CAST(10 AS BIGINT) AS topk,
       (SELECT CAST(count(*) AS BIGINT) FROM ({{formula_scores}})) AS n_rows
