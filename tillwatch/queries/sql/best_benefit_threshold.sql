SELECT threshold, tp, fp, fn, 1500 * tp AS fraud_prevented, 1500 * fn AS fraud_missed,
       5 * (tp + fp) AS review_cost, fraud_prevented - fraud_missed - review_cost AS net_benefit
FROM ${curve_points}
ORDER BY net_benefit DESC, threshold
LIMIT 1
