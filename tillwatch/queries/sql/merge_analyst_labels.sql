SELECT payment_id, is_fraud_transaction AS original_label,
       coalesce(found_fraud, is_fraud_transaction) AS merged_label,
       merged_label <> original_label AS changed, review_id, reviewed_at
FROM payments LEFT JOIN ${winning_reviews} USING (payment_id)
