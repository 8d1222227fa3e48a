SELECT payment_id,
       CASE WHEN price > -1 THEN ln(1 + price) END AS price_log,
       CASE WHEN price >= 0 THEN sqrt(price) END AS price_sqrt,
       1 / nullif(price + 1e-9, 0) AS txn_per_price,
       floor(price / 500) AS price_band,
       (price > 0 AND price % 100 = 0)::TINYINT AS is_round_price,
       (price < 50)::TINYINT AS is_micro_txn,
       (price > 5000)::TINYINT AS is_large_txn,
       (installment > 1)::TINYINT AS has_installment
FROM ${dated_payments}
