-- Per shopper: history orders, mean and population spread of the known gaps in
-- days, and the share of orders on each weekday and in each hour.
SELECT user_id, count(*) AS n_orders,
       avg(days_since_prior_order) FILTER (WHERE isfinite(days_since_prior_order)) AS mean_gap_days,
       stddev_pop(days_since_prior_order) FILTER (WHERE isfinite(days_since_prior_order)) AS std_gap_days,
       avg((order_dow = 0)::INTEGER) AS share_dow_0,
       avg((order_dow = 1)::INTEGER) AS share_dow_1,
       avg((order_dow = 2)::INTEGER) AS share_dow_2,
       avg((order_dow = 3)::INTEGER) AS share_dow_3,
       avg((order_dow = 4)::INTEGER) AS share_dow_4,
       avg((order_dow = 5)::INTEGER) AS share_dow_5,
       avg((order_dow = 6)::INTEGER) AS share_dow_6,
       avg((order_hour_of_day = 0)::INTEGER) AS share_hour_0,
       avg((order_hour_of_day = 1)::INTEGER) AS share_hour_1,
       avg((order_hour_of_day = 2)::INTEGER) AS share_hour_2,
       avg((order_hour_of_day = 3)::INTEGER) AS share_hour_3,
       avg((order_hour_of_day = 4)::INTEGER) AS share_hour_4,
       avg((order_hour_of_day = 5)::INTEGER) AS share_hour_5,
       avg((order_hour_of_day = 6)::INTEGER) AS share_hour_6,
       avg((order_hour_of_day = 7)::INTEGER) AS share_hour_7,
       avg((order_hour_of_day = 8)::INTEGER) AS share_hour_8,
       avg((order_hour_of_day = 9)::INTEGER) AS share_hour_9,
       avg((order_hour_of_day = 10)::INTEGER) AS share_hour_10,
       avg((order_hour_of_day = 11)::INTEGER) AS share_hour_11,
       avg((order_hour_of_day = 12)::INTEGER) AS share_hour_12,
       avg((order_hour_of_day = 13)::INTEGER) AS share_hour_13,
       avg((order_hour_of_day = 14)::INTEGER) AS share_hour_14,
       avg((order_hour_of_day = 15)::INTEGER) AS share_hour_15,
       avg((order_hour_of_day = 16)::INTEGER) AS share_hour_16,
       avg((order_hour_of_day = 17)::INTEGER) AS share_hour_17,
       avg((order_hour_of_day = 18)::INTEGER) AS share_hour_18,
       avg((order_hour_of_day = 19)::INTEGER) AS share_hour_19,
       avg((order_hour_of_day = 20)::INTEGER) AS share_hour_20,
       avg((order_hour_of_day = 21)::INTEGER) AS share_hour_21,
       avg((order_hour_of_day = 22)::INTEGER) AS share_hour_22,
       avg((order_hour_of_day = 23)::INTEGER) AS share_hour_23
FROM shop_orders WHERE eval_set = 'prior' GROUP BY user_id
