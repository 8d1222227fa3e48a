WITH chosen AS ${precision_threshold}
SELECT *, (fraud_probability >= (SELECT optimized_threshold FROM chosen))::BIGINT AS optimized_prediction,
       (SELECT optimized_threshold FROM chosen) AS optimized_threshold,
       (SELECT target_met FROM chosen) AS target_met
FROM ${logged_scores}
WHERE fraud_probability IS NOT NULL
