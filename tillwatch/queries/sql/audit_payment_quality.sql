WITH judged AS (
    SELECT payment_id, unnest([
        {expectation: 'has_id', percent: 0, holds: payment_id IS NOT NULL},
        {expectation: 'binary_label', percent: 0, holds: is_fraud_transaction IN (0, 1)},
        {expectation: 'readable_time', percent: 1, holds: payment_date IS NOT NULL},
        {expectation: 'has_merchant', percent: 1, holds: merchant_id IS NOT NULL},
        {expectation: 'positive_price', percent: 5, holds: price > 0 AND isfinite(price)},
        {expectation: 'positive_installments', percent: 5, holds: installment > 0},
        {expectation: 'binary_threeds', percent: 5, holds: is_threeds IN (0, 1)},
        {expectation: 'whole_card', percent: 5,
         holds: bin_number BETWEEN 0 AND 999999 AND last_four_digits BETWEEN 0 AND 9999},
        {expectation: 'plausible_email', percent: 5, holds: buyer_email LIKE '_%@_%'}], recursive := true)
    FROM ${timed_payments})
SELECT expectation, count(*) AS payments, count(*) FILTER (holds IS NOT TRUE) AS violations,
       "percent" / 100 AS tolerance, 100 * violations <= "percent" * count(*) AS met,
       min(payment_id) FILTER (holds IS NOT TRUE) AS first_violation
FROM judged
GROUP BY expectation, "percent"
