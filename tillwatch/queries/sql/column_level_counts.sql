WITH levels AS (
    SELECT column_name, level, count(*) AS n, sum(label) AS frauds
    FROM (SELECT COLUMNS(*)::VARCHAR, is_fraud_transaction AS label
          FROM (SELECT * REPLACE (CASE WHEN price = 0 THEN 0 ELSE price END AS price) FROM payments))
    UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(* EXCLUDE (label))))
    GROUP BY column_name, level)
SELECT column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS column_kind,
       coalesce(sum(n) FILTER (level IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(frauds) FILTER (level IS NULL), 0)::BIGINT AS null_frauds,
       count(n) AS unique_levels,
       coalesce(max(n), 0) AS top_level_rows
FROM (DESCRIBE payments) LEFT JOIN levels USING (column_name)
GROUP BY column_name, column_type
