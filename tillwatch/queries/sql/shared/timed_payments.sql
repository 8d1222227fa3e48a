-- Every payment, with null for a time that is not readable.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(payment_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
          AND payment_date NOT LIKE '0000%'
         THEN TRY_CAST(payment_date AS TIMESTAMP) END AS payment_date)
FROM payments
