-- The second build reads the same statement, with "payments" standing for the training side only.
WITH training AS (
    SELECT * FROM payments
    WHERE payment_id IN (
        SELECT payment_id FROM ${dated_payments} WHERE payment_date < TIMESTAMP '2024-09-01')),
builds AS (
    SELECT 'informed' AS build, COLUMNS(*)::VARCHAR FROM ${build_advanced_features}
    UNION ALL
    (WITH payments AS (SELECT * FROM training)
     SELECT 'blind', COLUMNS(*)::VARCHAR FROM ${build_advanced_features})),
pairs AS (
    SELECT feature, max(value) FILTER (build = 'informed') AS a, max(value) FILTER (build = 'blind') AS b
    FROM builds UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (build, payment_id))))
    GROUP BY feature, payment_id
    HAVING count(*) = 2)
SELECT column_name AS feature, count(pairs.feature) AS compared_rows,
       count(*) FILTER (
           CASE WHEN column_type = 'DOUBLE' AND a IS NOT NULL AND b IS NOT NULL
                THEN abs(a::DOUBLE - b::DOUBLE) > 1e-5 * greatest(1, abs(a::DOUBLE), abs(b::DOUBLE))
                ELSE a IS DISTINCT FROM b END) AS changed_rows,
       changed_rows > 0 AS leaks
FROM (DESCRIBE SELECT * FROM ${build_advanced_features})
ANTI JOIN (DESCRIBE payments) USING (column_name)
LEFT JOIN pairs ON pairs.feature = column_name
GROUP BY column_name
