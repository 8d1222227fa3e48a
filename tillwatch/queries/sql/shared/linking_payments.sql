SELECT payment_id, is_fraud_transaction, 'email:' || buyer_email AS email,
       'card:' || bin_number || '_' || last_four_digits AS card
FROM payments
WHERE buyer_email <> '' AND bin_number IS NOT NULL AND last_four_digits IS NOT NULL
