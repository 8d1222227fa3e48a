WITH decided AS (
    SELECT is_fraud_transaction AS actual, final_prediction AS predicted
    FROM score_log WHERE final_prediction IS NOT NULL),
classes AS (
    SELECT line,
           coalesce(avg((actual = class)::INTEGER) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INTEGER) FILTER (actual = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (actual = class) AS support
    FROM (VALUES ('legit', 0), ('fraud', 1)) AS names(line, class)
    LEFT JOIN decided ON class IN (actual, predicted)
    GROUP BY line)
SELECT * FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(avg((actual = predicted)::INTEGER), 0), count(*) FROM decided
UNION ALL
SELECT 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted_avg', sum("precision" * support) / greatest(sum(support), 1),
       sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM classes
