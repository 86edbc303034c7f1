-- Labelled survey ids without any feature row.
SELECT DISTINCT dhsid AS cluster_id, substr(dhsid, 1, 2) AS country, CAST(substr(dhsid, 3, 4) AS INTEGER) AS year
FROM survey_clusters WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi)
  AND dhsid NOT IN (SELECT dhsid FROM cluster_features)
