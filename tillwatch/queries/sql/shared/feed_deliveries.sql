SELECT * REPLACE (make_timestamp(epoch_us(payment_date)) AS payment_date,
                  make_timestamp(epoch_us(received_at)) AS received_at)
FROM payment_feed
