-- Points of distinct rows with mean BMI capped at 35; missing stays missing.
WITH d AS (SELECT DISTINCT * FROM survey_clusters)
SELECT dhsid AS cluster_id, longnum AS lon, latnum AS lat,
  CASE WHEN mean_bmi IS NULL OR isnan(mean_bmi) THEN NULL WHEN mean_bmi > 35 THEN 35.0 ELSE mean_bmi END AS value
FROM d
