WITH members AS (
    SELECT s.payment_id, s.is_fraud_transaction AS fraud, s.final_prediction AS flagged,
           unnest(['payment', 'email', 'card', 'merchant', 'day']) AS unit,
           unnest([NULL, buyer_email, bin_number || '_' || last_four_digits, merchant_id::VARCHAR,
                   s.payment_date::DATE::VARCHAR]) AS member_of
    FROM ${logged_scores} AS s LEFT JOIN payments USING (payment_id)
    WHERE final_prediction IS NOT NULL),
summed AS (
    SELECT unit, sum(fraud * flagged) AS hits,
           unnest(['precision', 'recall']) AS metric, unnest([sum(flagged), sum(fraud)]) AS size
    FROM members
    GROUP BY unit, member_of, if(member_of IS NULL, payment_id, NULL)),
centred AS (
    SELECT *, sum(hits) OVER whole / sum(size) OVER whole AS estimate
    FROM summed WHERE size > 0
    WINDOW whole AS (PARTITION BY unit, metric)),
spread AS (
    SELECT unit, metric, count(*) AS clusters, sum(size)::BIGINT AS trials, estimate,
           sqrt(sum((hits - estimate * size) ** 2) * clusters / nullif(clusters - 1, 0)) / trials AS standard_error,
           standard_error ** 2 / nullif(estimate * (1 - estimate) / trials, 0) AS design_effect
    FROM centred
    GROUP BY unit, metric, estimate),
-- z is the normal quantile of 97.5%.
bounded AS (
    SELECT *, 1.959963984540054::DOUBLE AS z, if(clusters > 1, trials / greatest(design_effect, 1), NULL) AS n,
           (estimate + z * z / (2 * n)) / (1 + z * z / n) AS middle,
           z * sqrt(estimate * (1 - estimate) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM spread)
SELECT * EXCLUDE (z, n, middle, margin), middle - margin AS low, middle + margin AS high FROM bounded
