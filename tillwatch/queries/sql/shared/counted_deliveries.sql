SELECT *, bin_number || '_' || last_four_digits AS card_identifier
FROM ${feed_deliveries}
WHERE received_at BETWEEN payment_date AND payment_date + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
