SELECT metric,
       max(value) FILTER (policy = 'baseline') AS baseline,
       max(value) FILTER (policy = 'optimized') AS optimized,
       optimized - baseline AS difference,
       100 * difference / nullif(baseline, 0) AS percent_change
FROM ${business_impact_report}
UNPIVOT (value FOR metric IN (tp, fp, fn, tn, "precision", recall, f1))
GROUP BY metric
