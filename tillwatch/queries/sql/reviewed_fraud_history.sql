-- Each confirmation stands from its review until the payment's next one.
WITH dated AS ${dated_payments},
standing AS (
    SELECT buyer_email, card_identifier, merchant_id, reviewed_at AS since, verdict,
           lead(reviewed_at, 1, 'infinity') OVER (PARTITION BY payment_id ORDER BY reviewed_at, review_id)
               AS until
    FROM ${decisive_reviews} JOIN dated USING (payment_id)
    WHERE reviewed_at >= payment_date
    QUALIFY verdict = 'fraud')
SELECT payment_id,
       (SELECT count(*) FROM standing s
        WHERE s.buyer_email IS NOT DISTINCT FROM p.buyer_email
          AND since < payment_date AND payment_date <= until) AS email_known_frauds,
       (SELECT count(*) FROM standing s
        WHERE s.card_identifier IS NOT DISTINCT FROM p.card_identifier
          AND since < payment_date AND payment_date <= until) AS card_known_frauds,
       (SELECT count(*) FROM standing s
        WHERE s.merchant_id IS NOT DISTINCT FROM p.merchant_id
          AND since < payment_date AND payment_date <= until) AS merchant_known_frauds
FROM dated p
