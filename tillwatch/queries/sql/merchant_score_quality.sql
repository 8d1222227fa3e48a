WITH ranked AS (
    SELECT merchant_id, fraud_probability AS score, s.is_fraud_transaction AS fraud,
           sum(fraud) OVER above AS tp, count(*) OVER above AS flagged
    FROM score_log s LEFT JOIN payments USING (payment_id)
    WHERE fraud_probability IS NOT NULL
    WINDOW above AS (PARTITION BY merchant_id ORDER BY fraud_probability DESC)),
tuned AS (
    SELECT *, arg_max(score, [tp, -score]) FILTER (10 * tp >= 7 * flagged)
                  OVER (PARTITION BY merchant_id) AS best
    FROM ranked)
SELECT merchant_id, count(*) AS payments, sum(fraud)::BIGINT AS frauds,
       coalesce(avg(tp / flagged) FILTER (fraud = 1), 0) AS average_precision,
       coalesce(best, 0.5) AS threshold, best IS NOT NULL AS target_met,
       coalesce(avg(fraud) FILTER (score >= coalesce(best, 0.5)), 0) AS "precision",
       coalesce(avg((score >= coalesce(best, 0.5))::INTEGER) FILTER (fraud = 1), 0) AS recall
FROM tuned
GROUP BY merchant_id, best
