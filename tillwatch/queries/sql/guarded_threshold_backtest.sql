WITH scored AS (
    SELECT date_trunc('week', payment_date)::DATE AS week_start, fraud_probability AS score,
           is_fraud_transaction AS fraud, avg(fraud) OVER above AS share, count(*) OVER above AS n
    FROM ${logged_scores}
    WHERE fraud_probability IS NOT NULL
    WINDOW above AS (PARTITION BY date_trunc('week', payment_date) ORDER BY fraud_probability DESC)),
-- z is the normal quantile of each confidence.
leveled AS (
    SELECT *, unnest([0.5, 0.95])::DOUBLE AS confidence, unnest([0, 1.6448536269514722])::DOUBLE AS z FROM scored),
bounded AS (
    SELECT *, (share + z * z / (2 * n) - z * sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
                  AS bound
    FROM leveled),
tuned AS (
    SELECT week_start + 7 AS next_week, confidence, min(score) FILTER (bound >= 0.7) AS threshold,
           arg_min(share, score) FILTER (bound >= 0.7) AS tuned_precision,
           arg_min(bound, score) FILTER (bound >= 0.7) AS precision_floor
    FROM bounded
    GROUP BY ALL)
SELECT week_start, confidence, threshold, tuned_precision, precision_floor,
       count(*) FILTER (score >= threshold AND fraud = 1) AS tp,
       count(*) FILTER (score >= threshold AND fraud = 0) AS fp,
       count(*) FILTER (fraud = 1) - tp AS fn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       if(tp + fp > 0, 10 * tp >= 7 * (tp + fp), NULL) AS target_held
FROM scored JOIN tuned ON week_start = next_week
GROUP BY week_start, confidence, threshold, tuned_precision, precision_floor
