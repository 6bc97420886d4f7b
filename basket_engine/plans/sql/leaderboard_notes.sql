-- Display annotations of each leaderboard row.
WITH b AS ({{leaderboard}}), r AS ({{ingested_runs}})
SELECT b.file_name, b.rank, upper(b.model) AS model_label, b.rank = 1 AS is_best,
       coalesce(b.roc_auc >= 0.83, false) AS meets_target,
       CASE WHEN r.num_features IS NOT NULL AND r.cat_features IS NOT NULL
            THEN CAST(r.num_features AS VARCHAR) || '+' || CAST(r.cat_features AS VARCHAR) END AS feature_label,
       (SELECT arg_min(train_secs, rank) FROM b WHERE model = 'logreg') AS best_logreg_secs
FROM b JOIN r ON r.file_name = b.file_name
