SELECT coalesce(first(threshold ORDER BY tp DESC, threshold), 0.5) AS optimized_threshold,
       count(*) > 0 AS target_met
FROM ${curve_points}
WHERE 10 * tp >= 7 * (tp + fp)
