-- A row per dated payment and text feature.
SELECT payment_id, is_fraud_transaction, payment_date >= TIMESTAMP '2024-09-01' AS in_test, feature, level
FROM ${dated_payments}
UNPIVOT INCLUDE NULLS (level FOR feature IN (
    payment_channel, payment_group, payment_currency, payment_type, card_type, card_family,
    card_association, buyer_city, buyer_country, merchant_register_date,
    merchant_work_beginning_date, merchant_city, merchant_type, merchant_company_type,
    merchant_source_name, merchant_segment, merchant_onboarding_source, bin_first_2, bin_first_4))
