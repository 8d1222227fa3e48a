SELECT count(*) AS payments,
       count(*) FILTER (is_fraud_transaction = 1) AS frauds,
       count(*) FILTER (is_fraud_transaction = 0) AS legitimate,
       avg(is_fraud_transaction) AS fraud_rate,
       avg(1 - is_fraud_transaction) AS legitimate_share,
       legitimate / nullif(frauds, 0) AS imbalance,
       min(payment_date) AS first_payment,
       max(payment_date) AS last_payment,
       count(*) FILTER (payment_date IS NULL) AS unreadable_times,
       (SELECT count(*) FROM (DESCRIBE payments))::INTEGER AS column_count
FROM ${timed_payments}
