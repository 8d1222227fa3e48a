WITH levels AS (
    SELECT feature, count(*) FILTER (NOT in_test) AS train, count(*) FILTER (in_test) AS test,
           train / nullif(sum(train) OVER whole, 0) - test / nullif(sum(test) OVER whole, 0) AS moved
    FROM ${category_values}
    WHERE feature <> 'merchant_register_date'
    GROUP BY feature, level
    WINDOW whole AS (PARTITION BY feature))
SELECT feature,
       count(*) FILTER (train > 0) AS train_levels,
       count(*) FILTER (test > 0) AS test_levels,
       count(*) FILTER (train = 0) AS unseen_levels,
       coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS unseen_rows,
       sum(abs(moved)) / 2 AS shift
FROM levels
GROUP BY feature
