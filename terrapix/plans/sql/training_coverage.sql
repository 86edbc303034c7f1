-- Labelled clusters of each country's top year, and how many have each input of training.
WITH present AS (SELECT * FROM survey_clusters WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi)),
d AS (SELECT DISTINCT * FROM present),
u AS (SELECT * FROM d WHERE dhsid IN (SELECT dhsid FROM d GROUP BY dhsid HAVING count(*) = 1)),
c AS (SELECT *, substr(dhsid, 1, 2) AS country, CAST(substr(dhsid, 3, 4) AS INTEGER) AS yr FROM u),
cnt AS (SELECT country, yr, count(*) AS n FROM c GROUP BY 1, 2),
top AS (SELECT country, yr FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, yr) AS r FROM cnt) WHERE r = 1),
k AS (SELECT c.* FROM c JOIN top USING (country, yr)),
t AS (SELECT left(split_part(path, '/', -1), 6) || lpad(split_part(split_part(path, '_', -1), '.', 1), 8, '0') AS id,
             bool_or(coalesce(len(red) = 1024 AND len(green) = 1024 AND len(blue) = 1024, false)) AS image FROM tile_records GROUP BY 1),
e AS (SELECT DISTINCT split_part(image_name, '.', 1) AS id FROM image_embeddings WHERE model = 'vit_b16'),
f AS (SELECT DISTINCT dhsid AS id FROM cluster_features)
SELECT country, yr AS year, count(*) AS n_clusters, count(t.id) AS n_file, count(*) FILTER (t.image) AS n_image, count(e.id) AS n_embedding,
    count(f.id) AS n_features, count(*) FILTER (t.image AND e.id IS NOT NULL AND f.id IS NOT NULL) AS n_complete
FROM k LEFT JOIN t ON t.id = k.dhsid LEFT JOIN e ON e.id = k.dhsid LEFT JOIN f ON f.id = k.dhsid GROUP BY 1, 2
