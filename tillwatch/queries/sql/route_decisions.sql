SELECT payment_id, payment_date, fraud_probability,
       CASE WHEN fraud_probability > 0.98 THEN 'block'
            WHEN fraud_probability >= 0.5 THEN 'review'
            WHEN fraud_probability < 0.5 THEN 'allow'
            ELSE 'unscored' END AS decision
FROM ${logged_scores}
