SELECT payment_id,
       count(*) OVER email AS email_total_txn_count,
       (email_total_txn_count = 1)::TINYINT AS is_new_email,
       avg(price) OVER email AS email_avg_price,
       stddev_samp(price) OVER email AS email_std_price,
       count(DISTINCT [merchant_id]) OVER email AS email_unique_merchants,
       abs(price - email_avg_price) / nullif(email_avg_price + 1e-9, 0) AS price_deviation_from_avg,
       email_std_price / nullif(email_avg_price + 1e-9, 0) AS email_price_cv
FROM ${dated_payments}
WINDOW email AS (PARTITION BY buyer_email)
