-- Number, lowest and highest class of the quintile BMI labelling and the two threshold labellings.
WITH present AS (SELECT * FROM survey_clusters WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi)),
d AS (SELECT DISTINCT * FROM present),
u AS (SELECT * FROM d WHERE dhsid IN (SELECT dhsid FROM d GROUP BY dhsid HAVING count(*) = 1)),
c AS (SELECT *, substr(dhsid, 1, 2) AS country, CAST(substr(dhsid, 3, 4) AS INTEGER) AS yr FROM u),
cnt AS (SELECT country, yr, count(*) AS n FROM c GROUP BY 1, 2),
top AS (SELECT country, yr FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, yr) AS r FROM cnt) WHERE r = 1),
k AS (SELECT c.* FROM c JOIN top USING (country, yr)),
q AS (SELECT quantile_cont(mean_bmi, [0.2, 0.4, 0.6, 0.8]) AS e FROM k),
d2 AS (SELECT DISTINCT * FROM survey_clusters),
u2 AS (SELECT * FROM d2 WHERE dhsid IN (SELECT dhsid FROM d2 GROUP BY dhsid HAVING count(*) = 1)),
quint AS (SELECT dhsid AS cluster_id, country, yr AS year, mean_bmi,
       CAST((mean_bmi > e[1])::INT + (mean_bmi > e[2])::INT + (mean_bmi > e[3])::INT + (mean_bmi > e[4])::INT AS INTEGER) AS bmi_class
FROM k, q),
thr AS (SELECT dhsid AS cluster_id,
  CASE WHEN isnan(mean_bmi) THEN NULL ELSE mean_bmi END AS mean_bmi,
  CASE WHEN mean_bmi IS NULL OR isnan(mean_bmi) THEN NULL WHEN mean_bmi <= 19.9 THEN 0 WHEN mean_bmi <= 24.9 THEN 1 ELSE 2 END AS bmi_class,
  CASE WHEN isnan(under5_mortality_rate) THEN NULL ELSE under5_mortality_rate END AS mortality,
  CASE WHEN under5_mortality_rate IS NULL OR isnan(under5_mortality_rate) THEN NULL
       WHEN under5_mortality_rate <= 16.6 THEN 0 WHEN under5_mortality_rate <= 33.2 THEN 1 ELSE 2 END AS mortality_class
FROM u2),
allc AS (SELECT 'bmi_quintile' AS labelling, bmi_class AS c FROM quint UNION ALL
         SELECT 'bmi_threshold', bmi_class FROM thr UNION ALL SELECT 'mortality_threshold', mortality_class FROM thr)
SELECT labelling, CAST(count(DISTINCT c) AS INTEGER) AS n_classes, CAST(min(c) AS INTEGER) AS smallest, CAST(max(c) AS INTEGER) AS largest
FROM allc WHERE c IS NOT NULL GROUP BY 1
