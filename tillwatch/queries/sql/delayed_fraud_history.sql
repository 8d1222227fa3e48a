SELECT payment_id,
       count(fraud) OVER merchant AS merchant_historic_fraud_count,
       count(fraud) OVER email AS email_has_prior_fraud_count,
       count(fraud) OVER card AS card_has_prior_fraud_count,
       count(fraud) OVER bin AS bin_historic_fraud_count,
       count(fraud) OVER city AS city_historic_fraud_count,
       merchant_historic_fraud_count / (count(*) OVER merchant + 1) AS merchant_fraud_rate
FROM (SELECT *, nullif(is_fraud_transaction, 0) AS fraud FROM ${dated_payments})
WINDOW merchant AS (PARTITION BY merchant_id ORDER BY payment_date
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 168 HOUR PRECEDING),
       email AS (PARTITION BY buyer_email ORDER BY payment_date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 168 HOUR PRECEDING),
       card AS (PARTITION BY card_identifier ORDER BY payment_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 168 HOUR PRECEDING),
       bin AS (PARTITION BY bin_first_4 ORDER BY payment_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 168 HOUR PRECEDING),
       city AS (PARTITION BY buyer_city ORDER BY payment_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 168 HOUR PRECEDING)
