SELECT review_id, payment_id, payment_date, reviewed_at, fraud_probability, final_prediction, verdict,
       (final_prediction = 1) = (verdict = 'fraud') AS agrees
FROM ${decisive_reviews} JOIN ${logged_scores} USING (payment_id)
WHERE reviewed_at BETWEEN payment_date AND payment_date + INTERVAL 336 HOUR
