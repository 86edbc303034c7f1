-- Low, high, present and missing counts of each outcome over distinct rows.
WITH d AS (SELECT DISTINCT * FROM survey_clusters),
l AS (
  SELECT 'mean_bmi' AS outcome, mean_bmi AS v FROM d UNION ALL
  SELECT 'median_bmi', median_bmi FROM d UNION ALL
  SELECT 'under5_mortality_rate', under5_mortality_rate FROM d UNION ALL
  SELECT 'fully_vaccinated_children_rate', fully_vaccinated_children_rate FROM d)
SELECT outcome,
  min(CASE WHEN NOT isnan(v) THEN v END) AS low, max(CASE WHEN NOT isnan(v) THEN v END) AS high,
  count(CASE WHEN NOT isnan(v) THEN v END) AS n_present,
  count(*) - count(CASE WHEN NOT isnan(v) THEN v END) AS n_missing
FROM l GROUP BY 1
