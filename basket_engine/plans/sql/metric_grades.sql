-- Grade of every metrics file: error, warning or ok.
WITH p AS ({{parsed_runs}})
SELECT file_name,
       CASE WHEN NOT is_object OR NOT has_roc_auc OR NOT has_pr_auc OR NOT has_f1 OR NOT has_order_f1
                 OR roc_auc IS NULL OR roc_auc < 0.5 OR roc_auc > 1 THEN 'error'
            WHEN roc_auc < 0.7 OR coalesce(train_secs, 0) > 3600 THEN 'warning'
            ELSE 'ok' END AS status,
       CASE WHEN is_object THEN roc_auc END AS roc_auc
FROM p
