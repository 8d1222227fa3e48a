-- The sequential change test on the days of all payments, and on those of each merchant.
WITH RECURSIVE days AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY is_overall, merchant_id ORDER BY payment_day) AS n,
         dense_rank() OVER (ORDER BY is_overall, merchant_id) AS series
  FROM (SELECT grouping(merchant_id) = 1 AS is_overall, merchant_id, payment_date::DATE AS payment_day,
               count(*) AS payments, sum(is_fraud_transaction)::BIGINT AS frauds
        FROM ${logged_scores} LEFT JOIN (SELECT payment_id, merchant_id FROM payments) USING (payment_id)
        GROUP BY GROUPING SETS ((payment_day), (merchant_id, payment_day)))),
-- Each step carries the totals of the learning days since the last alert.
steps(series, n, learned_days, learned_payments, learned_frauds, baseline_rate, rise_score, fall_score) AS (
  SELECT DISTINCT series, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM days
  UNION ALL
  SELECT series, n, d + learns::INT, p + learns::INT * payments, f + learns::INT * frauds,
         CASE WHEN NOT learns THEN f / p END,
         CASE WHEN NOT learns THEN greatest(0, rise + frauds * ln(1.3) - 0.3 * f / p * payments) END,
         CASE WHEN NOT learns THEN greatest(0, fall + frauds * ln(0.7) + 0.3 * f / p * payments) END
  FROM (SELECT days.*, coalesce(rise_score, 0) AS rise, coalesce(fall_score, 0) AS fall,
               (greatest(rise, fall) <= 10)::INT AS kept, kept * learned_days AS d,
               kept * learned_payments AS p, kept * learned_frauds AS f, d < 14 OR f = 0 AS learns
        FROM steps JOIN days ON days.series = steps.series AND days.n = steps.n + 1))
SELECT is_overall, merchant_id, payment_day, payments, frauds, baseline_rate, rise_score, fall_score,
       CASE WHEN baseline_rate IS NULL THEN 'learning' WHEN rise_score > 10 THEN 'rising'
            WHEN fall_score > 10 THEN 'falling' ELSE 'stable' END AS status
FROM days JOIN steps USING (series, n)
