-- Average precision is the mean, over the frauds, of the precision at each one's score.
WITH ranked AS (
    SELECT *, avg(is_fraud_transaction) OVER (PARTITION BY period ORDER BY fraud_probability DESC) AS hit_rate
    FROM (SELECT *, unnest([strftime(payment_date, '%Y-%m'), 'all']) AS period FROM ${logged_scores})
    WHERE fraud_probability IS NOT NULL)
SELECT period, count(*) AS payments, sum(is_fraud_transaction)::BIGINT AS frauds,
       avg(is_fraud_transaction) AS fraud_rate,
       coalesce(avg(hit_rate) FILTER (is_fraud_transaction = 1), 0) AS average_precision
FROM ranked
GROUP BY period
