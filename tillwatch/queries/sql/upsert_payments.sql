WITH target AS (SELECT * FROM ${timed_payments} WHERE payment_date IS NOT NULL),
changes AS (
    SELECT typed.* FROM ${ingest_payment_csv} typed JOIN payment_lines USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY delivered_at DESC, line_id DESC) = 1)
SELECT *, 'kept' AS origin, NULL::BIGINT AS line_id FROM target ANTI JOIN changes USING (payment_id)
UNION ALL BY NAME
SELECT *,
       CASE WHEN payment_id IN (SELECT payment_id FROM target) THEN 'replaced' ELSE 'inserted' END AS origin
FROM changes
