SELECT payment_id,
       count(*) OVER card AS card_total_txn_count,
       (card_total_txn_count = 1)::TINYINT AS is_new_card,
       count(DISTINCT [merchant_id]) OVER card AS card_unique_merchants,
       count(DISTINCT [buyer_email]) OVER merchant AS merchant_unique_customers,
       count(*) OVER (PARTITION BY bin_first_4) AS bin_total_txn_count,
       avg(price) OVER merchant AS merchant_avg_price,
       abs(price - merchant_avg_price) / nullif(merchant_avg_price + 1e-9, 0)
           AS price_deviation_from_merchant_avg
FROM ${dated_payments}
WINDOW card AS (PARTITION BY card_identifier), merchant AS (PARTITION BY merchant_id)
