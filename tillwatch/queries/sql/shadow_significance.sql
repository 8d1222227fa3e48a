WITH shadow AS (
    SELECT payment_id, first(fraud_probability ORDER BY logged_at DESC, fraud_probability DESC) AS candidate
    FROM shadow_log
    WHERE fraud_probability IS NOT NULL
    GROUP BY payment_id),
paired AS (
    SELECT payment_id, is_fraud_transaction = 1 AS fraud, unnest(['live', 'shadow']) AS scorer,
           unnest([fraud_probability, candidate]) AS score
    FROM score_log JOIN shadow USING (payment_id)
    WHERE fraud_probability IS NOT NULL),
-- A row's midrank among all, less that within its class, counts the rows of the other class below it.
ranked AS (
    SELECT *, (rank() OVER everyone + count(*) OVER everyone - rank() OVER alike - count(*) OVER alike) / 2
              / nullif(count(*) OVER (PARTITION BY scorer) - count(*) OVER (PARTITION BY scorer, fraud), 0) AS below,
           if(fraud, below, 1 - below) AS placement
    FROM paired
    WINDOW everyone AS (PARTITION BY scorer ORDER BY score), alike AS (PARTITION BY scorer, fraud ORDER BY score)),
placed AS (
    SELECT scorer, fraud, placement FROM ranked
    UNION ALL
    SELECT 'difference', fraud, sum(if(scorer = 'shadow', placement, -placement)) FROM ranked GROUP BY payment_id, fraud)
SELECT scorer, count(fraud) AS payments, count(*) FILTER (fraud) AS frauds, avg(placement) FILTER (fraud) AS roc_area,
       sqrt(var_samp(placement) FILTER (fraud) / frauds
            + var_samp(placement) FILTER (NOT fraud) / (payments - frauds)) AS standard_error,
       roc_area - 1.959963984540054 * standard_error AS low, roc_area + 1.959963984540054 * standard_error AS high
FROM (SELECT unnest(['live', 'shadow', 'difference']) AS scorer) LEFT JOIN placed USING (scorer)
GROUP BY scorer
