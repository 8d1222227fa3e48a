SELECT is_fraud_transaction, count(*) AS payments, count(*) / (SELECT count(*) FROM payments) AS share
FROM payments
GROUP BY is_fraud_transaction
