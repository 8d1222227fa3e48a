WITH ranked AS (
    SELECT date_trunc('month', payment_date)::DATE AS score_month, fraud_probability AS score,
           is_fraud_transaction AS fraud, sum(fraud) OVER above AS hits, count(*) OVER above AS flagged
    FROM ${logged_scores}
    WHERE fraud_probability IS NOT NULL
    WINDOW above AS (PARTITION BY date_trunc('month', payment_date) ORDER BY fraud_probability DESC)),
chosen AS (
    SELECT score_month,
           coalesce(first(score ORDER BY hits DESC, score) FILTER (10 * hits >= 7 * flagged), 0.5)
               AS threshold
    FROM ranked
    GROUP BY score_month),
tuned AS (
    SELECT (score_month + INTERVAL 1 MONTH)::DATE AS next_month, threshold,
           coalesce(avg(fraud) FILTER (score >= threshold), 0) AS tuned_precision
    FROM ranked JOIN chosen USING (score_month)
    GROUP BY ALL)
SELECT score_month, threshold, tuned_precision,
       count(*) FILTER (score >= threshold AND fraud = 1) AS tp,
       count(*) FILTER (score >= threshold AND fraud = 0) AS fp,
       count(*) FILTER (score < threshold AND fraud = 1) AS fn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       "precision" >= 0.7 AS target_held
FROM ranked JOIN tuned ON score_month = next_month
GROUP BY score_month, threshold, tuned_precision
