-- Vaccination and mortality of distinct rows where neither is exactly zero (missing values pass as null).
WITH d AS (SELECT DISTINCT * FROM survey_clusters)
SELECT dhsid AS cluster_id,
  CASE WHEN isnan(fully_vaccinated_children_rate) THEN NULL ELSE fully_vaccinated_children_rate END AS vaccination,
  CASE WHEN isnan(under5_mortality_rate) THEN NULL ELSE under5_mortality_rate END AS mortality
FROM d WHERE coalesce(fully_vaccinated_children_rate <> 0, true) AND coalesce(under5_mortality_rate <> 0, true)
