SELECT *, 2 * "precision" * recall / ("precision" + recall + 1e-9) AS f1
FROM ${curve_points}
ORDER BY f1 DESC, threshold
LIMIT 1
