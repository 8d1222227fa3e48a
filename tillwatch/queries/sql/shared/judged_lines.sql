-- Every delivered line with its fields and the reason, if any, for not accepting it.
WITH split AS (
    SELECT *, list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
           ) AS f
    FROM payment_lines)
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN raw_line IS NULL OR NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){33}')
                THEN 'shape'
            WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(f[4], '-?\d+(\.\d+)?') OR len(list_filter(
                    [f[1], f[3], split_part(f[4], '.', 1), f[5], f[6], f[7], f[8], f[9], f[14], f[15], f[25]],
                    lambda n: n <> '' AND (NOT regexp_full_match(n, '-?\d+') OR TRY_CAST(n AS BIGINT) IS NULL)
                )) > 0 THEN 'number'
            WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                OR f[2] LIKE '0000%' OR TRY_CAST(f[2] AS TIMESTAMP) IS NULL THEN 'time'
            WHEN TRY_CAST(f[3] AS BIGINT) NOT IN (0, 1) THEN 'label'
       END AS reason
FROM split
