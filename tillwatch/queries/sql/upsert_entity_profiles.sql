SELECT entity_kind, entity_key, count(*) AS payments, sum(is_fraud_transaction)::BIGINT AS frauds,
       min(payment_date) AS first_seen, max(payment_date) AS last_seen,
       avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM (SELECT *, buyer_email AS email, card_identifier AS card, merchant_id::VARCHAR AS merchant
      FROM ${dated_payments})
UNPIVOT INCLUDE NULLS (entity_key FOR entity_kind IN (email, card, merchant))
GROUP BY entity_kind, entity_key
