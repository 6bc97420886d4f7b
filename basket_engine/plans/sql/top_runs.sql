-- The three best runs of the leaderboard.
WITH b AS ({{leaderboard}})
SELECT rank, file_name, model, roc_auc, pr_auc, order_f1_topk FROM b WHERE rank <= 3
