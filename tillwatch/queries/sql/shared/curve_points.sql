-- Confusion counts at every distinct score.
SELECT fraud_probability AS threshold,
       (sum(sum(is_fraud_transaction)) OVER flagged)::BIGINT AS tp,
       (sum(sum(1 - is_fraud_transaction)) OVER flagged)::BIGINT AS fp,
       (sum(sum(is_fraud_transaction)) OVER ())::BIGINT - tp AS fn,
       (sum(sum(1 - is_fraud_transaction)) OVER ())::BIGINT - fp AS tn,
       tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM score_log
WHERE fraud_probability IS NOT NULL
GROUP BY fraud_probability
WINDOW flagged AS (ORDER BY fraud_probability DESC)
