SELECT threshold, tp, fp, "precision", recall FROM ${curve_points}
UNION ALL
SELECT NULL, 0, 0, 1, 0
