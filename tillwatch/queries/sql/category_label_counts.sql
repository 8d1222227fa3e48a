SELECT feature, level,
       count(*) FILTER (is_fraud_transaction = 0) AS legit_rows,
       count(*) FILTER (is_fraud_transaction = 1) AS fraud_rows,
       avg(is_fraud_transaction) AS fraud_rate,
       count(*) * sum(fraud_rows) OVER whole / sum(count(*)) OVER whole AS expected_frauds
FROM ${category_values}
WHERE level IS NOT NULL
GROUP BY feature, level
WINDOW whole AS (PARTITION BY feature)
