-- Non-conflicting clusters with under-5 mortality above 35 and their trimmed, upper-cased U/R flag.
WITH d AS (SELECT DISTINCT * FROM survey_clusters),
u AS (SELECT * FROM d WHERE dhsid IN (SELECT dhsid FROM d GROUP BY dhsid HAVING count(*) = 1))
SELECT dhsid AS cluster_id,
  CASE WHEN upper(trim(urban_rura)) IN ('U', 'R') THEN upper(trim(urban_rura)) END AS urban_rural,
  under5_mortality_rate AS mortality
FROM u WHERE under5_mortality_rate > 35 AND NOT isnan(under5_mortality_rate)
