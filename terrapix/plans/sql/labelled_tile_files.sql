-- Tile files whose file-name id is a survey id with a usable BMI.
SELECT DISTINCT path, substr(regexp_extract(path, '[^/]*$', 0), 1, 6) || lpad(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1), CAST(greatest(8, length(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1))) AS INTEGER), '0') AS file_id FROM tile_records
WHERE substr(regexp_extract(path, '[^/]*$', 0), 1, 6) || lpad(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1), CAST(greatest(8, length(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1))) AS INTEGER), '0') IN (SELECT dhsid FROM survey_clusters WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi))
