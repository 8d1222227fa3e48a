SELECT target_percent, threshold, tp, fp, "precision", recall,
       100 * tp >= target_percent * (tp + fp) AS target_met
FROM (SELECT *, unnest([50, 60, 70, 80, 90, 95, 99]) AS target_percent FROM ${curve_points})
QUALIFY row_number() OVER (
    PARTITION BY target_percent
    ORDER BY target_met DESC, CASE WHEN target_met THEN tp ELSE "precision" END DESC, threshold) = 1
