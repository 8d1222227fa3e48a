WITH changes AS (
    SELECT typed.*, delivered_at,
           strftime(make_timestamp(epoch_us(delivered_at)), '%Y%m')::INTEGER AS delivery_month
    FROM ${ingest_payment_csv} typed JOIN payment_lines USING (line_id)),
states AS (
    SELECT *, 0 AS version FROM ${timed_payments} WHERE payment_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_month), CASE WHEN delivery_month < 202409 THEN 0 ELSE delivery_month END AS version
    FROM changes),
kept AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (
        PARTITION BY payment_id, version ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1)
SELECT * EXCLUDE (delivered_at, line_id),
       lead(version) OVER (PARTITION BY payment_id ORDER BY version) AS replaced_in, line_id
FROM kept
