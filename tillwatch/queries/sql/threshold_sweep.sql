SELECT threshold_percent,
       count(*) FILTER (fraud_probability >= threshold_percent / 100 AND is_fraud_transaction = 1) AS tp,
       count(*) FILTER (fraud_probability >= threshold_percent / 100 AND is_fraud_transaction = 0) AS fp,
       count(*) FILTER (fraud_probability < threshold_percent / 100 AND is_fraud_transaction = 1) AS fn,
       count(*) FILTER (fraud_probability < threshold_percent / 100 AND is_fraud_transaction = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       abs(threshold_percent / 100 - (SELECT optimized_threshold FROM ${precision_threshold})) < 0.05
           AS near_optimal
FROM (SELECT unnest([20, 30, 40, 50, 60, 70, 80]) AS threshold_percent)
LEFT JOIN score_log ON fraud_probability IS NOT NULL
GROUP BY threshold_percent
