SELECT count(payment_date) AS payments, count(payment_date) FILTER (is_fraud_transaction = 1) AS frauds,
       count(*) FILTER (payment_date IS NULL) AS unreadable_rows,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment, 65 AS "columns"
FROM ${timed_payments}
