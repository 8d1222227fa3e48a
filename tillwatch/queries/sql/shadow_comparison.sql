WITH shadow AS (
    SELECT payment_id, first(fraud_probability ORDER BY logged_at DESC, fraud_probability DESC) AS candidate
    FROM shadow_log
    WHERE fraud_probability IS NOT NULL
    GROUP BY payment_id),
paired AS (
    SELECT is_fraud_transaction AS fraud, unnest(['live', 'shadow']) AS scorer,
           unnest([fraud_probability, candidate]) AS score, unnest([candidate, fraud_probability]) AS rival
    FROM score_log JOIN shadow USING (payment_id)
    WHERE fraud_probability IS NOT NULL),
ranked AS (SELECT *, avg(fraud) OVER (PARTITION BY scorer ORDER BY score DESC) AS hit_rate FROM paired)
SELECT scorer, count(score) AS payments, count(*) FILTER (fraud = 1) AS frauds,
       count(*) FILTER (score >= 0.5 AND fraud = 1) AS tp,
       count(*) FILTER (score >= 0.5 AND fraud = 0) AS fp,
       count(*) FILTER (score >= 0.5 AND rival < 0.5 AND fraud = 1) AS caught_alone,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(frauds, 1) AS recall,
       coalesce(avg(hit_rate) FILTER (fraud = 1), 0) AS average_precision
FROM (SELECT unnest(['live', 'shadow']) AS scorer) LEFT JOIN ranked USING (scorer)
GROUP BY scorer
