SELECT *
FROM (SELECT * EXCLUDE (buyer_name, buyer_surname, buyer_email, buyer_gsm, last_four_digits)
      FROM ${timed_payments})
JOIN (SELECT * EXCLUDE (payment_date, is_long_weekend) REPLACE (is_long_weekend AS is_weekend)
      FROM ${calendar_features}) USING (payment_id)
JOIN ${amount_features} USING (payment_id)
JOIN (SELECT * EXCLUDE (card_identifier) FROM ${card_features}) USING (payment_id)
JOIN ${merchant_geo_features} USING (payment_id)
JOIN ${fraud_history_features} USING (payment_id)
JOIN ${velocity_features} USING (payment_id)
JOIN ${email_profile_features} USING (payment_id)
JOIN ${card_merchant_profile_features} USING (payment_id)
JOIN ${email_card_link_features} USING (payment_id)
JOIN ${interaction_features} USING (payment_id)
