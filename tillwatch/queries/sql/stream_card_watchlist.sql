SELECT bin_number || '_' || last_four_digits AS card_identifier, count(*) AS confirmed_frauds,
       max(reviewed_at) AS last_confirmed_at
FROM ${winning_reviews} JOIN payments USING (payment_id)
WHERE verdict = 'fraud' AND card_identifier IS NOT NULL
GROUP BY card_identifier
