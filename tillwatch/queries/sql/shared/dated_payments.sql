-- The payments with a readable time, and their card keys.
SELECT *,
       bin_number || '_' || last_four_digits AS card_identifier,
       left(bin_number::VARCHAR, 2) AS bin_first_2,
       left(bin_number::VARCHAR, 4) AS bin_first_4
FROM ${timed_payments}
WHERE payment_date IS NOT NULL
