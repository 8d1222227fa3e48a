SELECT payment_id,
       count(DISTINCT [card_identifier]) OVER (PARTITION BY buyer_email) AS email_unique_cards,
       count(DISTINCT [buyer_email]) OVER (PARTITION BY card_identifier) AS card_unique_emails,
       (email_unique_cards > 3)::TINYINT AS email_many_cards,
       (card_unique_emails > 2)::TINYINT AS card_shared_emails
FROM ${dated_payments}
