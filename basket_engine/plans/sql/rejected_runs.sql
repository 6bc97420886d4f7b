-- Metrics files that cannot be used, with the reason and the absent keys.
WITH p AS ({{parsed_runs}})
SELECT file_name, written_at,
       CASE WHEN NOT is_object THEN 'unparsable' ELSE 'missing_key' END AS reason,
       CASE WHEN is_object THEN concat_ws(',',
            CASE WHEN NOT has_model THEN 'model' END, CASE WHEN NOT has_roc_auc THEN 'roc_auc' END,
            CASE WHEN NOT has_pr_auc THEN 'pr_auc' END, CASE WHEN NOT has_f1 THEN 'f1_at_0.5' END,
            CASE WHEN NOT has_order_f1 THEN 'order_f1_topk' END) END AS missing_keys
FROM p WHERE NOT (is_object AND has_model AND has_roc_auc AND has_pr_auc AND has_f1 AND has_order_f1)
