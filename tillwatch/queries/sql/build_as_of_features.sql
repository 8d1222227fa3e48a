SELECT whole.* REPLACE (
           p.email_total_txn_count AS email_total_txn_count,
           p.card_total_txn_count AS card_total_txn_count,
           p.bin_total_txn_count AS bin_total_txn_count,
           p.is_new_email AS is_new_email,
           p.is_new_card AS is_new_card,
           p.is_new_email * p.is_new_card AS new_email_and_card,
           p.email_avg_price AS email_avg_price,
           p.merchant_avg_price AS merchant_avg_price,
           p.email_std_price AS email_std_price,
           p.price_deviation_from_avg AS price_deviation_from_avg,
           p.price_deviation_from_merchant_avg AS price_deviation_from_merchant_avg,
           p.email_price_cv AS email_price_cv,
           l.email_unique_merchants AS email_unique_merchants,
           l.email_unique_cards AS email_unique_cards,
           l.card_unique_merchants AS card_unique_merchants,
           l.card_unique_emails AS card_unique_emails,
           l.merchant_unique_customers AS merchant_unique_customers,
           l.email_many_cards AS email_many_cards,
           l.card_shared_emails AS card_shared_emails)
FROM ${build_advanced_features} whole
JOIN ${as_of_profile_features} p USING (payment_id)
JOIN ${as_of_link_features} l USING (payment_id)
