-- Labelled history pairs per orders-since-last-purchase: pairs, share bought again, mean purchases.
WITH f AS ({{feature_table}})
SELECT orders_since_last, CAST(count(*) AS BIGINT) AS n_pairs, avg(y)::DOUBLE AS positive_rate,
       avg(times_bought)::DOUBLE AS mean_times_bought
FROM f GROUP BY orders_since_last
