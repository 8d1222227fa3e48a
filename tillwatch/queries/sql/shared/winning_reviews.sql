SELECT *, (verdict = 'fraud')::BIGINT AS found_fraud,
       min(reviewed_at) OVER (PARTITION BY payment_id) AS first_reviewed_at
FROM ${decisive_reviews}
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY reviewed_at DESC, review_id DESC) = 1
