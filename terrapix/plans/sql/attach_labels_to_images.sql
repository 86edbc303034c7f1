-- Scored images with the BMI of their single non-conflicting survey id.
WITH im AS (SELECT DISTINCT image_name, model FROM image_embeddings),
d AS (SELECT DISTINCT * FROM survey_clusters),
u AS (SELECT * FROM d WHERE dhsid IN (SELECT dhsid FROM d GROUP BY dhsid HAVING count(*) = 1))
SELECT image_name, model, split_part(image_name, '.', 1) AS cluster_id, u.mean_bmi
FROM im JOIN u ON split_part(image_name, '.', 1) = u.dhsid WHERE u.mean_bmi IS NOT NULL AND NOT isnan(u.mean_bmi)
