SELECT payment_date::DATE AS payment_day, count(*) AS payments,
       count(*) FILTER (final_prediction IS NULL) AS undecided,
       count(*) FILTER (final_prediction = 1 AND is_fraud_transaction = 1) AS tp,
       count(*) FILTER (final_prediction = 1 AND is_fraud_transaction = 0) AS fp,
       count(*) FILTER (final_prediction = 0 AND is_fraud_transaction = 1) AS fn,
       count(*) FILTER (final_prediction = 0 AND is_fraud_transaction = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       avg(is_fraud_transaction) AS fraud_rate,
       (tp + fp > 0 AND "precision" < 0.7) OR (tp + fn > 0 AND recall < 0.4) AS alert
FROM ${logged_scores}
GROUP BY payment_day
