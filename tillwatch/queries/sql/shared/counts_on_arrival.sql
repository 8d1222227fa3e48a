WITH firsts AS (
    SELECT *, least(payment_date, received_at) AS t, bin_number || '_' || last_four_digits AS card
    FROM ${feed_deliveries}
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
velocity AS (
    SELECT p.payment_id, p.received_at, p.t AS payment_time,
           count(q.t) FILTER (q.buyer_email IS NOT DISTINCT FROM p.buyer_email AND q.t > p.t - INTERVAL 1 HOUR)
               AS email_txn_last_1h,
           count(q.t) FILTER (q.buyer_email IS NOT DISTINCT FROM p.buyer_email) AS email_txn_last_24h,
           count(q.t) FILTER (q.card IS NOT DISTINCT FROM p.card AND q.t > p.t - INTERVAL 1 HOUR)
               AS card_txn_last_1h,
           count(q.t) FILTER (q.card IS NOT DISTINCT FROM p.card) AS card_txn_last_24h,
           count(q.t) FILTER (q.merchant_id IS NOT DISTINCT FROM p.merchant_id AND q.t > p.t - INTERVAL 1 HOUR)
               AS merchant_txn_last_1h
    FROM firsts p
    LEFT JOIN firsts q ON q.received_at < p.received_at AND q.t <= p.t AND q.t > p.t - INTERVAL 24 HOUR
    GROUP BY ALL),
verdicts AS (
    SELECT buyer_email, merchant_id, bin_number || '_' || last_four_digits AS card, verdict, reviewed_at,
           lead(reviewed_at, 1, TIMESTAMP 'infinity')
               OVER (PARTITION BY payment_id ORDER BY reviewed_at, review_id) AS stands_until
    FROM ${decisive_reviews} JOIN ${timed_payments} USING (payment_id)
    WHERE reviewed_at >= payment_date),
frauds AS (
    SELECT p.payment_id,
           count(v.verdict) FILTER (v.buyer_email IS NOT DISTINCT FROM p.buyer_email) AS email_known_frauds,
           count(v.verdict) FILTER (v.card IS NOT DISTINCT FROM p.card) AS card_known_frauds,
           count(v.verdict) FILTER (v.merchant_id IS NOT DISTINCT FROM p.merchant_id) AS merchant_known_frauds
    FROM firsts p LEFT JOIN verdicts v ON v.verdict = 'fraud' AND v.reviewed_at < p.t AND p.t <= v.stands_until
    GROUP BY ALL)
SELECT * FROM velocity JOIN frauds USING (payment_id)
