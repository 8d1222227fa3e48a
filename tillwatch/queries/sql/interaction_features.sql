SELECT payment_id,
       (count(*) OVER (PARTITION BY buyer_email) = 1
        AND count(*) OVER (PARTITION BY card_identifier) = 1)::TINYINT AS new_email_and_card,
       (hour(payment_date) < 6 AND isodow(payment_date) >= 5)::TINYINT AS night_weekend,
       (buyer_country <> 'Turkey')::TINYINT * (card_type IS NULL)::TINYINT AS foreign_buyer_and_card,
       (email_txn_last_1h > 5 AND email_has_prior_fraud_count > 0)::TINYINT AS high_vel_with_fraud_history,
       (buyer_city <> merchant_city)::TINYINT * (price > 5000)::TINYINT AS cross_border_large_txn
FROM ${dated_payments}
JOIN ${velocity_features} USING (payment_id)
JOIN ${fraud_history_features} USING (payment_id)
