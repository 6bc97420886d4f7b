-- Runs ranked by ROC-AUC (NULL last, ties by file), metrics rounded half to even.
WITH r AS ({{ingested_runs}})
SELECT CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, file_name) AS INTEGER) AS rank,
       file_name, model, round_even(roc_auc, 4) AS roc_auc, round_even(pr_auc, 4) AS pr_auc,
       round_even(f1_at_threshold, 4) AS f1_at_threshold, round_even(order_f1_topk, 4) AS order_f1_topk,
       round_even(train_secs, 4) AS train_secs, topk, seed
FROM r
