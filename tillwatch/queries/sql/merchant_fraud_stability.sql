WITH counts AS (
    SELECT merchant_id, m.merchant_segment,
           count(*) FILTER (NOT in_test) AS train_rows,
           count(*) FILTER (NOT in_test AND is_fraud_transaction = 1) AS train_frauds,
           count(*) FILTER (in_test) AS test_rows,
           count(*) FILTER (in_test AND is_fraud_transaction = 1) AS test_frauds
    FROM (SELECT *, payment_date >= TIMESTAMP '2024-09-01' AS in_test FROM ${dated_payments})
    FULL JOIN merchants m USING (merchant_id)
    GROUP BY ALL)
SELECT *,
       test_frauds * train_rows / nullif(train_frauds * test_rows, 0) - 1 AS relative_change,
       CASE WHEN relative_change IS NULL THEN 'unknown'
            WHEN 10 * abs(test_frauds * train_rows - train_frauds * test_rows) < 3 * train_frauds * test_rows
                THEN 'stable'
            WHEN relative_change > 0 THEN 'rising'
            ELSE 'falling' END AS status
FROM counts
