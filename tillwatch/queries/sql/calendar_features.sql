SELECT payment_id, payment_date,
       hour(payment_date)::TINYINT AS hour,
       isodow(payment_date)::TINYINT AS day_of_week,
       day(payment_date)::TINYINT AS day_of_month,
       month(payment_date)::TINYINT AS month,
       (isodow(payment_date) IN (6, 7))::TINYINT AS is_weekend,
       (isodow(payment_date) IN (5, 6, 7))::TINYINT AS is_long_weekend,
       (hour(payment_date) < 6)::TINYINT AS is_night,
       (hour(payment_date) BETWEEN 9 AND 17)::TINYINT AS is_business_hours,
       (hour(payment_date) NOT BETWEEN 6 AND 21)::TINYINT AS is_late_night
FROM ${dated_payments}
