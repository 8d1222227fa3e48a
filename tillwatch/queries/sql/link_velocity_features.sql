-- A window is open at its start, so each frame is one microsecond short of its length.
WITH paid AS (
    SELECT payment_id, epoch_us(payment_date) AS t, buyer_email, card_identifier,
           if(buyer_email IS NOT NULL, card_identifier, NULL) AS card,
           if(card_identifier IS NOT NULL, buyer_email, NULL) AS email
    FROM ${dated_payments})
SELECT payment_id,
       count(DISTINCT card) OVER (by_email RANGE 3599999999 PRECEDING) AS email_cards_last_1h,
       count(DISTINCT card) OVER (by_email RANGE 86399999999 PRECEDING) AS email_cards_last_24h,
       count(DISTINCT card) OVER (by_email RANGE 604799999999 PRECEDING) AS email_cards_last_7d,
       count(DISTINCT email) OVER (by_card RANGE 3599999999 PRECEDING) AS card_emails_last_1h,
       count(DISTINCT email) OVER (by_card RANGE 86399999999 PRECEDING) AS card_emails_last_24h,
       count(DISTINCT email) OVER (by_card RANGE 604799999999 PRECEDING) AS card_emails_last_7d
FROM paid
WINDOW by_email AS (PARTITION BY buyer_email ORDER BY t), by_card AS (PARTITION BY card_identifier ORDER BY t)
