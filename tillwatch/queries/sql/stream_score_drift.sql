WITH scores AS (
    SELECT payment_date::DATE AS payment_day, fraud_probability AS score, payment_day < DATE '2024-09-01' AS is_past
    FROM ${logged_scores}),
ranked AS (
    SELECT score, count(*) OVER (ORDER BY score DESC) AS reaching, count(*) OVER () AS known
    FROM scores WHERE is_past AND score IS NOT NULL),
cuts AS (
    SELECT coalesce(list_sort(list(DISTINCT edge)), []) AS edges
    FROM (SELECT max(score) AS edge FROM ranked, unnest([5, 10, 20, 50] || range(100, 1000, 100)) AS shares(cut)
          WHERE 1000 * reaching >= cut * known GROUP BY cut)),
binned AS (
    SELECT *, CASE WHEN score IS NULL THEN 0 ELSE 1 + len([edge FOR edge IN edges IF score >= edge]) END AS own_bin,
           unnest(range(len(edges) + 2)) AS bin
    FROM scores, cuts),
baseline AS (
    SELECT bin, count(*) FILTER (own_bin = bin) AS before, count(*) AS baseline_rows FROM binned WHERE is_past GROUP BY bin),
days AS (
    SELECT payment_day, bin, edges, count(*) FILTER (own_bin = bin) AS now, count(*) AS payments
    FROM binned WHERE NOT is_past GROUP BY ALL),
terms AS (
    SELECT *, len(edges) + 1 AS dof,
           (coalesce(before, 0) + 0.5::DOUBLE) / (coalesce(baseline_rows, 0) + (dof + 1) / 2) AS expected,
           (now + 0.5::DOUBLE) / (payments + (dof + 1) / 2) AS found, (found - expected) * ln(found / expected) AS term
    FROM days LEFT JOIN baseline USING (bin))
SELECT payment_day, payments, max(now) FILTER (bin = 0) OVER whole_day AS missing,
       sum(term) OVER whole_day AS stability_index,
       (dof + 2 * sqrt(dof * ln(1000)) + 2 * ln(1000)) * (1 / payments + 1 / baseline_rows) AS noise_limit,
       coalesce(stability_index >= 0.1 AND stability_index > noise_limit, false) AS drifted,
       bin AS moved_bin, CASE WHEN bin > 1 THEN edges[bin - 1] END AS moved_from, edges[bin] AS moved_to,
       before / baseline_rows AS baseline_share, now / payments AS day_share
FROM terms
WINDOW whole_day AS (PARTITION BY payment_day)
QUALIFY row_number() OVER (PARTITION BY payment_day ORDER BY term DESC, bin) = 1
