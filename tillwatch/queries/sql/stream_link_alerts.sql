WITH linked AS (
    SELECT payment_date, unnest(['email', 'card']) AS entity_kind,
           unnest([buyer_email, card_identifier]) AS entity, unnest([card_identifier, buyer_email]) AS partner
    FROM ${counted_deliveries}
    WHERE buyer_email IS NOT NULL AND card_identifier IS NOT NULL),
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, payment_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM linked)
SELECT entity_kind, entity, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(DISTINCT partner) AS partners, count(*) AS payments
FROM windowed
GROUP BY entity_kind, entity, window_start
HAVING partners >= 3
