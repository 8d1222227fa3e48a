-- The bursts of the payment table and of the live feed.
WITH paid AS (
    SELECT 'table' AS origin, payment_date, buyer_email, card_identifier, price, is_threeds FROM ${dated_payments}
    UNION ALL
    SELECT 'feed', payment_date, buyer_email, card_identifier, price, is_threeds FROM ${counted_deliveries}),
owned AS (
    SELECT *, unnest(['email', 'card']) AS entity_kind, unnest([buyer_email, card_identifier]) AS entity FROM paid),
paused AS (
    SELECT *, payment_date > lag(payment_date) OVER timeline + INTERVAL 10 MINUTE AS after_pause
    FROM owned WHERE entity IS NOT NULL
    WINDOW timeline AS (PARTITION BY origin, entity_kind, entity ORDER BY payment_date)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY origin, entity_kind, entity ORDER BY payment_date) AS run
    FROM paused)
SELECT origin, entity_kind, entity, min(payment_date) AS first_paid, max(payment_date) AS last_paid,
       count(*) AS payments, coalesce(sum(price), 0) AS amount, count(*) FILTER (price < 50) AS small_payments,
       count(*) FILTER (is_threeds IS DISTINCT FROM 1) AS without_threeds,
       coalesce(min(payment_date) FILTER (price < 50) < min(payment_date) FILTER (price >= 50), false) AS escalating
FROM numbered
GROUP BY origin, entity_kind, entity, run
HAVING count(*) >= 3
