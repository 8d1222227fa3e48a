WITH cells AS (
  SELECT payment_id, side, feature, value
  FROM (SELECT payment_id, CASE WHEN payment_date < TIMESTAMP '2024-09-01' THEN 'train' ELSE 'test' END AS side,
               COLUMNS(* EXCLUDE (
                 payment_id, payment_date, is_fraud_transaction, merchant_id, payment_channel, payment_group,
                 payment_currency, payment_type, card_type, card_family, card_association, buyer_city, buyer_country,
                 merchant_register_date, merchant_work_beginning_date, merchant_city, merchant_type,
                 merchant_company_type, merchant_source_name, merchant_segment, merchant_onboarding_source,
                 bin_first_2, bin_first_4))::DOUBLE
        FROM ${build_advanced_features})
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (payment_id, side))))),
fills AS (SELECT feature, median(value) AS fill, count(value) AS known FROM cells WHERE side = 'train' GROUP BY feature)
SELECT payment_id, feature, side, coalesce(fill, 0) AS filled_value, coalesce(known, 0) AS train_values
FROM cells LEFT JOIN fills USING (feature)
WHERE value IS NULL
