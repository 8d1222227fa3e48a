SELECT payment_id, card_identifier, bin_first_2, bin_first_4, (card_type IS NULL)::TINYINT AS is_foreign_card
FROM ${dated_payments}
