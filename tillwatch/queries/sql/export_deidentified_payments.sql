SELECT * EXCLUDE (payment_id, buyer_name, buyer_surname, buyer_email, buyer_gsm, last_four_digits)
FROM ${timed_payments}
WHERE payment_date IS NOT NULL
