-- A row per payment and numeric feature of the standard ranking.
SELECT is_fraud_transaction::BIGINT AS is_fraud_transaction, feature, value
FROM (SELECT COLUMNS([
          'is_fraud_transaction', 'price', 'installment', 'is_threeds', 'blockage_day_count',
          'settlement_period', 'payment_source_id', 'bin_number', 'price_log', 'price_sqrt',
          'txn_per_price', 'merchant_age_days', 'merchant_historic_fraud_count',
          'email_has_prior_fraud_count', 'card_has_prior_fraud_count', 'merchant_fraud_rate',
          'email_txn_last_1h', 'email_txn_last_24h', 'card_txn_last_1h', 'card_txn_last_24h',
          'merchant_txn_last_1h', 'email_amount_last_24h', 'merchant_txn_per_price_1h',
          'email_avg_price', 'price_deviation_from_avg'])::DOUBLE
      FROM ${build_base_features})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_fraud_transaction))))
