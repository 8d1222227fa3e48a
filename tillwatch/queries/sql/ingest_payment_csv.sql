SELECT line_id, f[1]::BIGINT AS payment_id, f[2]::TIMESTAMP AS payment_date,
       f[3]::BIGINT AS is_fraud_transaction, f[4]::DOUBLE AS price, f[5]::BIGINT AS installment,
       f[6]::BIGINT AS is_threeds, f[7]::BIGINT AS blockage_day_count, f[8]::BIGINT AS settlement_period,
       f[9]::BIGINT AS payment_source_id, f[10] AS payment_channel, f[11] AS payment_group,
       f[12] AS payment_currency, f[13] AS payment_type, f[14]::BIGINT AS bin_number,
       f[15]::BIGINT AS last_four_digits, f[16] AS card_type, f[17] AS card_family,
       f[18] AS card_association, f[19] AS buyer_email, f[20] AS buyer_name, f[21] AS buyer_surname,
       f[22] AS buyer_gsm, f[23] AS buyer_city, f[24] AS buyer_country, f[25]::BIGINT AS merchant_id,
       f[26] AS merchant_register_date, f[27] AS merchant_work_beginning_date, f[28] AS merchant_city,
       f[29] AS merchant_type, f[30] AS merchant_company_type, f[31] AS merchant_source_name,
       f[32] AS merchant_segment, f[33] AS merchant_onboarding_source
FROM ${judged_lines}
WHERE reason IS NULL
