WITH rebuilt AS (
    SELECT payment_id,
           (sum(merged_label) OVER merchant - merged_label)::BIGINT AS merchant_historic_fraud_count,
           (sum(merged_label) OVER email - merged_label)::BIGINT AS email_has_prior_fraud_count,
           (sum(merged_label) OVER card - merged_label)::BIGINT AS card_has_prior_fraud_count,
           (sum(merged_label) OVER bin - merged_label)::BIGINT AS bin_historic_fraud_count,
           (sum(merged_label) OVER city - merged_label)::BIGINT AS city_historic_fraud_count,
           merchant_historic_fraud_count / count(*) OVER merchant AS merchant_fraud_rate
    FROM ${dated_payments} JOIN ${merge_analyst_labels} USING (payment_id)
    WINDOW merchant AS (PARTITION BY merchant_id ORDER BY payment_date, payment_id),
           email AS (PARTITION BY buyer_email ORDER BY payment_date, payment_id),
           card AS (PARTITION BY card_identifier ORDER BY payment_date, payment_id),
           bin AS (PARTITION BY bin_first_4 ORDER BY payment_date, payment_id),
           city AS (PARTITION BY buyer_city ORDER BY payment_date, payment_id))
SELECT rebuilt.*,
       (rebuilt.merchant_historic_fraud_count <> stale.merchant_historic_fraud_count)::INTEGER
       + (rebuilt.email_has_prior_fraud_count <> stale.email_has_prior_fraud_count)::INTEGER
       + (rebuilt.card_has_prior_fraud_count <> stale.card_has_prior_fraud_count)::INTEGER
       + (rebuilt.bin_historic_fraud_count <> stale.bin_historic_fraud_count)::INTEGER
       + (rebuilt.city_historic_fraud_count <> stale.city_historic_fraud_count)::INTEGER AS changed_counts
FROM rebuilt JOIN ${fraud_history_features} stale USING (payment_id)
WHERE changed_counts > 0
