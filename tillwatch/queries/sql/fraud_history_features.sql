SELECT payment_id,
       (sum(fraud) OVER merchant - fraud)::BIGINT AS merchant_historic_fraud_count,
       (sum(fraud) OVER email - fraud)::BIGINT AS email_has_prior_fraud_count,
       (sum(fraud) OVER card - fraud)::BIGINT AS card_has_prior_fraud_count,
       (sum(fraud) OVER bin - fraud)::BIGINT AS bin_historic_fraud_count,
       (sum(fraud) OVER city - fraud)::BIGINT AS city_historic_fraud_count,
       merchant_historic_fraud_count / count(*) OVER merchant AS merchant_fraud_rate,
       (email_has_prior_fraud_count > 0)::TINYINT AS email_ever_fraud,
       (card_has_prior_fraud_count > 0)::TINYINT AS card_ever_fraud
FROM (SELECT *, is_fraud_transaction AS fraud FROM ${dated_payments})
WINDOW merchant AS (PARTITION BY merchant_id ORDER BY payment_date, payment_id),
       email AS (PARTITION BY buyer_email ORDER BY payment_date, payment_id),
       card AS (PARTITION BY card_identifier ORDER BY payment_date, payment_id),
       bin AS (PARTITION BY bin_first_4 ORDER BY payment_date, payment_id),
       city AS (PARTITION BY buyer_city ORDER BY payment_date, payment_id)
