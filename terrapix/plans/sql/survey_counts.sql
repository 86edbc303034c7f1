-- Rows, clusters and labelled clusters per country and id year.
SELECT substr(dhsid, 1, 2) AS country, CAST(substr(dhsid, 3, 4) AS INTEGER) AS year,
  substr(dhsid, 1, 2) || substr(dhsid, 3, 4) || '_' || substr(dhsid, 3, 4) AS survey_folder,
  count(*) AS n_rows, count(DISTINCT dhsid) AS n_clusters,
  count(DISTINCT CASE WHEN mean_bmi IS NOT NULL AND NOT isnan(mean_bmi) THEN dhsid END) AS n_labelled
FROM survey_clusters GROUP BY 1, 2, 3
