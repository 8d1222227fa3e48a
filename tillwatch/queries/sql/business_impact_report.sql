WITH decisions AS (
    SELECT payment_date, is_fraud_transaction = 1 AS fraud, unnest(['baseline', 'optimized']) AS policy,
           unnest([final_prediction, optimized_prediction]) = 1 AS flagged
    FROM ${optimize_precision}
    WHERE final_prediction IS NOT NULL)
SELECT policy,
       count(*) FILTER (flagged AND fraud) AS tp,
       count(*) FILTER (flagged AND NOT fraud) AS fp,
       count(*) FILTER (NOT flagged AND fraud) AS fn,
       count(*) FILTER (NOT flagged AND NOT fraud) AS tn,
       tp + fp AS review_queue,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fn / greatest(tp + fn, 1) AS missed_share,
       fp / greatest(fp + tn, 1) AS false_positive_rate,
       1500 * tp AS fraud_prevented,
       1500 * fn AS fraud_missed,
       5 * review_queue AS review_cost,
       fraud_prevented - review_cost AS savings_vs_no_model,
       savings_vs_no_model - fraud_missed AS net_benefit,
       12 * net_benefit / greatest(count(DISTINCT date_trunc('month', payment_date)), 1) AS annual_net_benefit
FROM (SELECT unnest(['baseline', 'optimized']) AS policy) LEFT JOIN decisions USING (policy)
GROUP BY policy
