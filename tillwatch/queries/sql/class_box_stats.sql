WITH known AS (
    SELECT * FROM ${base_measurements}
    WHERE value IS NOT NULL AND feature IN (SELECT feature FROM ${base_anova} WHERE feature_rank <= 6)),
boxes AS (
    SELECT feature, is_fraud_transaction, count(*) AS n,
           quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM known
    GROUP BY ALL),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside,
           max(value) OVER (PARTITION BY feature) > 1000 AS log_scale
    FROM known JOIN boxes USING (feature, is_fraud_transaction))
SELECT feature, is_fraud_transaction, n, q1, median, q3,
       min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers,
       log_scale
FROM fenced
GROUP BY ALL
