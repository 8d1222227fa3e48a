WITH sides AS (
    SELECT min(payment_date) FILTER (NOT in_test) AS train_first,
           max(payment_date) FILTER (NOT in_test) AS train_last,
           count(*) FILTER (NOT in_test) AS train_rows,
           count(*) FILTER (NOT in_test AND is_fraud_transaction = 1) AS train_frauds,
           avg(is_fraud_transaction) FILTER (NOT in_test) AS train_fraud_rate,
           min(payment_date) FILTER (in_test) AS test_first,
           max(payment_date) FILTER (in_test) AS test_last,
           count(*) FILTER (in_test) AS test_rows,
           count(*) FILTER (in_test AND is_fraud_transaction = 1) AS test_frauds,
           avg(is_fraud_transaction) FILTER (in_test) AS test_fraud_rate,
           count(*) FILTER (in_test IS NULL) AS unreadable_rows
    FROM (SELECT *, payment_date >= TIMESTAMP '2024-09-01' AS in_test FROM ${timed_payments}))
SELECT *,
       (epoch_us(test_first) - epoch_us(train_last)) / 3600000000 AS gap_hours,
       (epoch_us(test_last) - epoch_us(test_first)) // 86400000000 AS test_days,
       test_rows / nullif(test_days, 0) AS daily_payments,
       test_frauds / nullif(test_days, 0) AS daily_frauds,
       test_fraud_rate / nullif(train_fraud_rate, 0) - 1 AS relative_change,
       coalesce(gap_hours > 0, false) AS no_overlap,
       coalesce(test_days >= 1 AND test_frauds >= 1, false) AS adequate,
       10 * abs(test_frauds * train_rows - train_frauds * test_rows) < 3 * train_frauds * test_rows AS stable,
       no_overlap AND adequate AND stable AS valid
FROM sides
