WITH levels AS (
    SELECT feature, level,
           count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (NOT is_after AND fraud) AS frauds_before,
           count(*) FILTER (is_after) AS rows_after, count(*) FILTER (is_after AND fraud) AS frauds_after
    FROM (SELECT payment_date >= TIMESTAMP '2024-09-01' AS is_after, is_fraud_transaction = 1 AS fraud,
                 COLUMNS(['merchant_id', 'merchant_segment', 'payment_channel', 'is_threeds', 'card_type', 'bin_first_4',
                          'buyer_country', 'buyer_city'])::VARCHAR
          FROM ${dated_payments})
    UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE (is_after, fraud))))
    GROUP BY ALL),
rates AS (
    SELECT *,
           rows_before / nullif(sum(rows_before) OVER whole, 0) AS w0, rows_after / nullif(sum(rows_after) OVER whole, 0) AS w1,
           if(rows_before > 0, frauds_before / rows_before, frauds_after / rows_after) AS r0,
           if(rows_after > 0, frauds_after / rows_after, frauds_before / rows_before) AS r1,
           (sum(frauds_before) OVER whole / sum(rows_before) OVER whole
            + sum(frauds_after) OVER whole / sum(rows_after) OVER whole) / 2 AS overall
    FROM levels WINDOW whole AS (PARTITION BY feature))
SELECT * EXCLUDE (w0, w1, r0, r1, overall), (w1 - w0) * ((r0 + r1) / 2 - overall) AS mix_effect,
       (r1 - r0) * (w0 + w1) / 2 AS rate_effect, mix_effect + rate_effect AS effect
FROM rates
