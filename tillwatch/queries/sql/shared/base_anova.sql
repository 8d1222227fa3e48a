-- The standard ranking, without p-values, for which SQL has no function.
WITH classes AS (
    SELECT feature, count(*) AS total, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance
    FROM ${base_measurements}
    GROUP BY feature, is_fraud_transaction),
tests AS (
    SELECT feature,
           CASE WHEN sum(n) = sum(total) AND count(*) = 2 AND sum(n) > 2
                THEN nullif(product(n) / sum(n) * pow(max(mean) - min(mean), 2)
                            / (sum(n * variance) / (sum(n) - 2)), 'NaN') END AS statistic
    FROM classes
    GROUP BY feature)
SELECT *, (row_number() OVER (ORDER BY statistic DESC NULLS LAST, feature))::INTEGER AS feature_rank
FROM tests
