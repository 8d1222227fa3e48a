SELECT feature,
       count(*) FILTER (value = 1 AND label = 1) AS flagged_frauds,
       count(*) FILTER (value = 1 AND label = 0) AS flagged_legit,
       avg((value = 1)::INTEGER) FILTER (label = 1) AS fraud_share,
       avg((value = 1)::INTEGER) FILTER (label = 0) AS legit_share,
       fraud_share / nullif(legit_share, 0) AS share_ratio,
       avg(label) FILTER (value = 1) AS flagged_fraud_rate
FROM (SELECT * RENAME (is_fraud_transaction AS label) FROM ${build_advanced_features})
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    is_threeds, is_weekend, is_night, is_business_hours, is_late_night, is_round_price, is_micro_txn,
    is_large_txn, has_installment, is_foreign_card, is_new_merchant, is_cross_border, is_foreign_buyer,
    email_ever_fraud, card_ever_fraud, email_high_velocity_1h, card_high_velocity_1h, is_new_email,
    is_new_card, email_many_cards, card_shared_emails, new_email_and_card, night_weekend,
    foreign_buyer_and_card, high_vel_with_fraud_history, cross_border_large_txn))
GROUP BY feature
