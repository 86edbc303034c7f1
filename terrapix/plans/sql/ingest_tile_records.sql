-- Decoded tile records: one row per (path, record_no), the latest ingestion winning.
WITH d AS (SELECT DISTINCT * FROM tile_records),
r AS (SELECT *, row_number() OVER (PARTITION BY path, record_no ORDER BY ingested_at DESC) AS rn FROM d),
cur AS (SELECT path, record_no, substr(regexp_extract(path, '[^/]*$', 0), 1, 6) || lpad(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1), CAST(greatest(8, length(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1))) AS INTEGER), '0') AS file_id, dhsid AS record_id,
  CASE WHEN isnan(mean_bmi) THEN NULL ELSE CAST(mean_bmi AS DOUBLE) END AS mean_bmi,
  CASE WHEN isnan(median_bmi) THEN NULL ELSE CAST(median_bmi AS DOUBLE) END AS median_bmi,
  CASE WHEN isnan(under5_mortality_rate) THEN NULL ELSE CAST(under5_mortality_rate AS DOUBLE) END AS mortality,
  CAST(coalesce(len(red), 0) AS INTEGER) AS n_red, CAST(coalesce(len(green), 0) AS INTEGER) AS n_green, CAST(coalesce(len(blue), 0) AS INTEGER) AS n_blue,
  ingested_at FROM r WHERE rn = 1)
SELECT path, record_no, file_id, record_id, mean_bmi, median_bmi, mortality, n_red, n_green, n_blue,
  (n_red = 1024 AND n_green = 1024 AND n_blue = 1024) AS valid, ingested_at FROM cur
