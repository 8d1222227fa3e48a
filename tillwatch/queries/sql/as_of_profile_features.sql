SELECT payment_id,
       count(*) OVER email AS email_total_txn_count,
       count(*) OVER card AS card_total_txn_count,
       count(*) OVER bin AS bin_total_txn_count,
       (email_total_txn_count = 1)::TINYINT AS is_new_email,
       (card_total_txn_count = 1)::TINYINT AS is_new_card,
       avg(price) OVER email AS email_avg_price,
       avg(price) OVER merchant AS merchant_avg_price,
       stddev_samp(price) OVER email AS email_std_price,
       abs(price - email_avg_price) / nullif(email_avg_price + 1e-9, 0) AS price_deviation_from_avg,
       abs(price - merchant_avg_price) / nullif(merchant_avg_price + 1e-9, 0)
           AS price_deviation_from_merchant_avg,
       email_std_price / nullif(email_avg_price + 1e-9, 0) AS email_price_cv
FROM ${dated_payments}
WINDOW merchant AS (PARTITION BY merchant_id ORDER BY payment_date, payment_id),
       email AS (PARTITION BY buyer_email ORDER BY payment_date, payment_id),
       card AS (PARTITION BY card_identifier ORDER BY payment_date, payment_id),
       bin AS (PARTITION BY bin_first_4 ORDER BY payment_date, payment_id)
