WITH registered AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         merchant_register_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                 AND merchant_register_date NOT LIKE '0000%'
                THEN TRY_CAST(merchant_register_date AS TIMESTAMP) END AS registered_at
    FROM ${dated_payments})
SELECT payment_id,
       (epoch_us(payment_date) - epoch_us(registered_at)) // 86400000000 AS merchant_age_days,
       (merchant_age_days < 30)::TINYINT AS is_new_merchant,
       (buyer_city <> merchant_city)::TINYINT AS is_cross_border,
       (buyer_country <> 'Turkey')::TINYINT AS is_foreign_buyer
FROM registered
