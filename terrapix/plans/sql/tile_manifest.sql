-- One row per tile file with its survey folder, id from the name, size and record count.
SELECT path, split_part(path, '/', 2) AS folder, substr(split_part(path, '/', 2), 1, 2) AS country,
  TRY_CAST(substr(split_part(path, '/', 2), 3, 4) AS INTEGER) AS year, regexp_extract(path, '[^/]*$', 0) AS file_name,
  substr(regexp_extract(path, '[^/]*$', 0), 1, 6) || lpad(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1), CAST(greatest(8, length(split_part(regexp_extract(regexp_extract(path, '[^/]*$', 0), '_([^_]*)$', 1), '.', 1))) AS INTEGER), '0') AS file_id, max(file_bytes) AS file_bytes, CAST(count(DISTINCT record_no) AS INTEGER) AS n_records
FROM tile_records GROUP BY path
