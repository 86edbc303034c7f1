-- Balanced class weights n / (K n_k) over the training clusters.
WITH present AS (SELECT * FROM survey_clusters WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi)),
d AS (SELECT DISTINCT * FROM present),
u AS (SELECT * FROM d WHERE dhsid IN (SELECT dhsid FROM d GROUP BY dhsid HAVING count(*) = 1)),
c AS (SELECT *, substr(dhsid, 1, 2) AS country, CAST(substr(dhsid, 3, 4) AS INTEGER) AS yr FROM u),
cnt AS (SELECT country, yr, count(*) AS n FROM c GROUP BY 1, 2),
top AS (SELECT country, yr FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, yr) AS r FROM cnt) WHERE r = 1),
k AS (SELECT c.* FROM c JOIN top USING (country, yr)),
q AS (SELECT quantile_cont(mean_bmi, [0.2, 0.4, 0.6, 0.8]) AS e FROM k),
lab AS (SELECT dhsid AS cluster_id, CAST((mean_bmi > e[1])::INT + (mean_bmi > e[2])::INT + (mean_bmi > e[3])::INT + (mean_bmi > e[4])::INT AS INTEGER) AS bmi_class FROM k, q),
o AS (SELECT cluster_id, bmi_class, row_number() OVER (ORDER BY md5('231:' || cluster_id), cluster_id) AS position, count(*) OVER () AS n_all FROM lab),
sp AS (SELECT cluster_id, bmi_class, position, CASE WHEN position > n_all - floor(n_all * 0.15) THEN 'validation' ELSE 'train' END AS split FROM o),
g AS (SELECT bmi_class, count(*) AS n FROM sp WHERE split = 'train' GROUP BY 1)
SELECT bmi_class, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM g
