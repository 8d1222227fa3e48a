SELECT * REPLACE (make_timestamp(epoch_us(payment_date)) AS payment_date) FROM score_log
