SELECT payment_id, payment_date, is_fraud_transaction,
       CASE WHEN payment_date < TIMESTAMP '2024-09-01' THEN 'train' ELSE 'test' END AS side,
       CASE WHEN side = 'test' THEN NULL
            WHEN is_fraud_transaction = 0 THEN 1
            ELSE sum(1 - is_fraud_transaction) OVER (PARTITION BY side)
                 / sum(is_fraud_transaction) OVER (PARTITION BY side) END AS weight
FROM ${dated_payments}
