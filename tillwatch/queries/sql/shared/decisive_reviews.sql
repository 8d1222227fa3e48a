SELECT DISTINCT review_id, payment_id, make_timestamp(epoch_us(reviewed_at)) AS reviewed_at,
       lower(trim(verdict, ' ')) AS verdict
FROM analyst_reviews
WHERE lower(trim(verdict, ' ')) IN ('fraud', 'legit')
