-- Vaccination and mortality histograms in 20 equal-width bins, of distinct rows where neither is exactly zero.
WITH d AS (SELECT DISTINCT * FROM survey_clusters),
k AS (SELECT fully_vaccinated_children_rate AS vaccination, under5_mortality_rate AS mortality FROM d
      WHERE coalesce(fully_vaccinated_children_rate <> 0, true) AND coalesce(under5_mortality_rate <> 0, true)),
v AS (SELECT * FROM (SELECT 'vaccination' AS outcome, vaccination AS x FROM k UNION ALL SELECT 'mortality', mortality FROM k)
      WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT outcome, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
bins AS (SELECT outcome, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS lower, lo + (i + 1) * ((hi - lo) / 20) AS upper FROM range(20) t(i), r)
SELECT b.outcome, b.bin, b.lower, b.upper, count(v.x) AS count FROM bins b LEFT JOIN v
    ON v.outcome = b.outcome AND v.x >= b.lower AND (v.x < b.upper OR b.bin = 19) GROUP BY 1, 2, 3, 4
