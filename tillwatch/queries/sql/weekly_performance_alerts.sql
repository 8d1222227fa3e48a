WITH weeks AS (
    SELECT date_trunc('week', payment_date)::DATE AS week_start, count(*) AS payments,
           sum(is_fraud_transaction)::BIGINT AS frauds,
           sum(final_prediction * is_fraud_transaction)::BIGINT AS tp,
           sum(final_prediction * (1 - is_fraud_transaction))::BIGINT AS fp
    FROM ${logged_scores}
    WHERE final_prediction IS NOT NULL
    GROUP BY week_start)
SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(frauds, 1) AS recall,
       frauds / payments AS fraud_rate,
       fraud_rate / nullif(sum(frauds) OVER earlier / sum(payments) OVER earlier, 0) - 1 AS rate_change,
       10 * tp < 7 * (tp + fp) AS precision_alert,
       10 * tp < 4 * frauds AS recall_alert,
       rate_change IS NOT NULL
           AND 10 * abs(frauds * sum(payments) OVER earlier - payments * sum(frauds) OVER earlier)
               >= 3 * payments * sum(frauds) OVER earlier AS drift_alert
FROM weeks
WINDOW earlier AS (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
