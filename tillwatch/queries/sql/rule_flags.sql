SELECT payment_id, email_txn_last_1h, fraud_probability,
       email_txn_last_1h > 10 AND buyer_email IS NOT NULL AS velocity_rule,
       coalesce(fraud_probability >= 0.5, false) AND is_threeds IS DISTINCT FROM 1 AS threeds_rule,
       velocity_rule OR threeds_rule AS flagged
FROM payments JOIN ${velocity_features} USING (payment_id) LEFT JOIN score_log USING (payment_id)
