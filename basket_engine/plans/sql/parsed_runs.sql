-- Every metrics file parsed: validity, present keys and typed values.
WITH v AS (
  SELECT file_name, written_at, body,
         coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS is_object
  FROM run_metrics
)
SELECT file_name, written_at, body, coalesce(is_object, false) AS is_object,
       CASE WHEN is_object THEN json_exists(body, '$.model') END AS has_model,
       CASE WHEN is_object THEN json_exists(body, '$.roc_auc') END AS has_roc_auc,
       CASE WHEN is_object THEN json_exists(body, '$.pr_auc') END AS has_pr_auc,
       CASE WHEN is_object THEN json_exists(body, '$."f1_at_0.5"') END AS has_f1,
       CASE WHEN is_object THEN json_exists(body, '$.order_f1_topk') END AS has_order_f1,
       CASE WHEN is_object THEN json_extract_string(body, '$.model') END AS model,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.roc_auc') AS DOUBLE) END AS roc_auc,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.pr_auc') AS DOUBLE) END AS pr_auc,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$."f1_at_0.5"') AS DOUBLE) END AS f1_at_threshold,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.order_f1_topk') AS DOUBLE) END AS order_f1_topk,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.topk') AS BIGINT) END AS topk,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.n_train') AS BIGINT) END AS n_train,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.n_valid') AS BIGINT) END AS n_valid,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.train_secs') AS DOUBLE) END AS train_secs,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.num_features') AS BIGINT) END AS num_features,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.cat_features') AS BIGINT) END AS cat_features,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.memory_peak_mb') AS DOUBLE) END AS memory_peak_mb,
       CASE WHEN is_object THEN TRY_CAST(json_extract_string(body, '$.seed') AS BIGINT) END AS seed
FROM v
