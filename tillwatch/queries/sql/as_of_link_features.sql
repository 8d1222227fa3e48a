SELECT payment_id,
       count(DISTINCT [merchant_id]) OVER email AS email_unique_merchants,
       count(DISTINCT [card_identifier]) OVER email AS email_unique_cards,
       count(DISTINCT [merchant_id]) OVER card AS card_unique_merchants,
       count(DISTINCT [buyer_email]) OVER card AS card_unique_emails,
       count(DISTINCT [buyer_email]) OVER merchant AS merchant_unique_customers,
       (email_unique_cards > 3)::TINYINT AS email_many_cards,
       (card_unique_emails > 2)::TINYINT AS card_shared_emails
FROM ${dated_payments}
WINDOW merchant AS (PARTITION BY merchant_id ORDER BY payment_date, payment_id),
       email AS (PARTITION BY buyer_email ORDER BY payment_date, payment_id),
       card AS (PARTITION BY card_identifier ORDER BY payment_date, payment_id)
