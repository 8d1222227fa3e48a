SELECT * EXCLUDE (
           is_late_night, price_band, is_micro_txn, is_large_txn, is_new_merchant,
           bin_historic_fraud_count, city_historic_fraud_count, email_ever_fraud, card_ever_fraud,
           email_txn_last_6h, card_amount_last_1h, email_high_velocity_1h, card_high_velocity_1h,
           email_std_price, email_price_cv, merchant_unique_customers, bin_total_txn_count,
           merchant_avg_price, price_deviation_from_merchant_avg, email_unique_cards,
           card_unique_emails, email_many_cards, card_shared_emails, new_email_and_card,
           night_weekend, foreign_buyer_and_card, high_vel_with_fraud_history, cross_border_large_txn)
         REPLACE ((day_of_week >= 6)::TINYINT AS is_weekend)
FROM ${build_advanced_features}
