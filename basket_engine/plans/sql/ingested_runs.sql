-- Runs of the metrics files that hold every required key.
WITH p AS ({{parsed_runs}})
SELECT file_name, written_at, model, roc_auc, pr_auc, f1_at_threshold, order_f1_topk, topk,
       n_train, n_valid, train_secs, num_features, cat_features, memory_peak_mb, seed
FROM p WHERE is_object AND has_model AND has_roc_auc AND has_pr_auc AND has_f1 AND has_order_f1
