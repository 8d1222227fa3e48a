SELECT * EXCLUDE (email_ever_fraud, card_ever_fraud, merchant_txn_per_price_1h,
                  email_high_velocity_1h, card_high_velocity_1h)
FROM (SELECT payment_id, date_trunc('month', payment_date)::DATE AS payment_month FROM ${dated_payments})
JOIN ${fraud_history_features} USING (payment_id)
JOIN ${velocity_features} USING (payment_id)
