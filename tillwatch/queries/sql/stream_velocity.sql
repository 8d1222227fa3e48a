-- A window is open at its start, so each frame is one microsecond short of its length.
SELECT payment_id,
       count(*) OVER email_1h AS email_txn_last_1h,
       count(*) OVER email_6h AS email_txn_last_6h,
       count(*) OVER email_24h AS email_txn_last_24h,
       count(*) OVER card_1h AS card_txn_last_1h,
       count(*) OVER card_24h AS card_txn_last_24h,
       count(*) OVER merchant_1h AS merchant_txn_last_1h,
       CASE WHEN price IS NOT NULL THEN coalesce(sum(price) OVER email_24h, 0) END AS email_amount_last_24h,
       CASE WHEN price IS NOT NULL THEN coalesce(sum(price) OVER card_1h, 0) END AS card_amount_last_1h
FROM (SELECT *, epoch_us(payment_date) AS t FROM ${counted_deliveries})
WINDOW email_1h AS (PARTITION BY buyer_email ORDER BY t RANGE 3599999999 PRECEDING EXCLUDE CURRENT ROW),
       email_6h AS (PARTITION BY buyer_email ORDER BY t RANGE 21599999999 PRECEDING EXCLUDE CURRENT ROW),
       email_24h AS (PARTITION BY buyer_email ORDER BY t RANGE 86399999999 PRECEDING EXCLUDE CURRENT ROW),
       card_1h AS (PARTITION BY card_identifier ORDER BY t RANGE 3599999999 PRECEDING EXCLUDE CURRENT ROW),
       card_24h AS (PARTITION BY card_identifier ORDER BY t RANGE 86399999999 PRECEDING EXCLUDE CURRENT ROW),
       merchant_1h AS (PARTITION BY merchant_id ORDER BY t RANGE 3599999999 PRECEDING EXCLUDE CURRENT ROW)
