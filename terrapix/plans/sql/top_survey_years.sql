-- Each country's id year with the most distinct labelled ids (earlier year on ties).
WITH ids AS (SELECT DISTINCT dhsid FROM survey_clusters WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi)),
cnt AS (SELECT substr(dhsid, 1, 2) AS country, CAST(substr(dhsid, 3, 4) AS INTEGER) AS year, count(*) AS n_clusters FROM ids GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_clusters DESC, year) AS rn,
             CAST(count(*) OVER (PARTITION BY country) AS INTEGER) AS n_years FROM cnt)
SELECT country, year, n_clusters, n_years FROM r WHERE rn = 1
