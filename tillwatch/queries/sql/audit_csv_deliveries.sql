WITH lines AS (
    SELECT *, CASE WHEN reason IS NULL THEN TRY_CAST(f[1] AS BIGINT) END AS id FROM ${judged_lines})
SELECT file_name, make_timestamp(epoch_us(max(delivered_at))) AS delivered_at,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'shape') AS bad_shape,
       count(*) FILTER (reason = 'missing') AS bad_missing,
       count(*) FILTER (reason = 'number') AS bad_number,
       count(*) FILTER (reason = 'time') AS bad_time,
       count(*) FILTER (reason = 'label') AS bad_label,
       count(DISTINCT payment_id) AS known_payments,
       count(DISTINCT id) FILTER (payment_id IS NULL) AS new_payments
FROM lines LEFT JOIN payments ON id = payment_id
GROUP BY file_name
