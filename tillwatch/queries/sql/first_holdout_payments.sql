SELECT payment_id, (row_number() OVER (ORDER BY payment_date, payment_id))::INTEGER AS row_no,
       payment_date, merchant_id, price, is_fraud_transaction
FROM ${dated_payments}
WHERE payment_date >= TIMESTAMP '2024-09-01'
QUALIFY row_no <= 1000
