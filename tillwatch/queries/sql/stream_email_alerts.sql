SELECT buyer_email, date_trunc('hour', payment_date) AS hour_start, count(*) AS payments,
       coalesce(sum(price), 0) AS amount, count(*) FILTER (is_threeds IS DISTINCT FROM 1) AS without_threeds
FROM ${counted_deliveries}
WHERE buyer_email IS NOT NULL
GROUP BY ALL
HAVING count(*) > 10
