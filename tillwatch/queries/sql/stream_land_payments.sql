SELECT feed.*,
       CASE WHEN payment_date IS NULL THEN 'undated'
            WHEN received_at < payment_date THEN 'ahead'
            WHEN received_at > payment_date + INTERVAL 60 MINUTE THEN 'late'
            ELSE 'on_time' END AS timing,
       merchant_city, merchant_segment, merchants.merchant_id IS NOT NULL AS merchant_known
FROM ${feed_deliveries} feed LEFT JOIN merchants ON feed.merchant_id = merchants.merchant_id
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
