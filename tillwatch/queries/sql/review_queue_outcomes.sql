SELECT date_trunc('month', routed.payment_date)::DATE AS payment_month, decision,
       count(*) AS payments, count(verdict) AS reviewed,
       count(*) FILTER (verdict = 'fraud') AS confirmed,
       count(*) FILTER (verdict = 'legit') AS cleared,
       count(*) FILTER (found_fraud <> is_fraud_transaction) AS label_conflicts,
       avg((epoch_us(first_reviewed_at) - epoch_us(routed.payment_date)) / 3600000000) AS avg_hours_to_review
FROM ${route_decisions} routed
JOIN score_log USING (payment_id)
LEFT JOIN ${winning_reviews} USING (payment_id)
GROUP BY ALL
