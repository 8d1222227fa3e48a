WITH arms AS (
    SELECT arm, threshold::DOUBLE AS threshold, count(fraud_probability) AS payments,
           count(*) FILTER (fraud_probability >= threshold AND is_fraud_transaction = 1) AS tp,
           count(*) FILTER (fraud_probability >= threshold AND is_fraud_transaction = 0) AS fp,
           count(*) FILTER (fraud_probability < threshold AND is_fraud_transaction = 1) AS fn
    FROM (VALUES ('A', 0.25), ('B', 0.9785)) AS design(arm, threshold)
    LEFT JOIN score_log
        ON arm = CASE WHEN regexp_matches(md5(payment_id::VARCHAR), '^[0-7]') THEN 'A' ELSE 'B' END
    GROUP BY ALL),
test AS (
    SELECT sum(tp) / sum(tp + fp) AS pooled,
           sum(CASE arm WHEN 'B' THEN 1 ELSE -1 END * tp / (tp + fp)) AS gain,
           sum(1 / (tp + fp)) AS spread
    FROM arms
    HAVING min(tp + fp) > 0)
SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       (1500 * (tp - fn) - 5 * (tp + fp)) / greatest(payments, 1) AS benefit_per_payment,
       (SELECT gain / nullif(sqrt(pooled * (1 - pooled) * spread), 0) FROM test) AS precision_z
FROM arms
