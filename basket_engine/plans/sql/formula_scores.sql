-- Feature rows scored with the model-free formula score.
SELECT user_id, product_id, y,
       times_bought::DOUBLE / (times_bought::DOUBLE + orders_since_last::DOUBLE + 1.0) AS score
FROM ({{feature_table}}) f
