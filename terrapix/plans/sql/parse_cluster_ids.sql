-- Country, year, numeric country code and survey folder of every distinct id.
WITH ids AS (SELECT DISTINCT dhsid AS cluster_id FROM survey_clusters),
p AS (SELECT cluster_id,
        CASE WHEN regexp_matches(cluster_id, '^[A-Za-z]{2}') THEN substr(cluster_id, 1, 2) END AS country,
        CAST(nullif(regexp_extract(cluster_id, '[0-9]{4}', 0), '') AS INTEGER) AS year FROM ids)
SELECT cluster_id, country, year,
  CAST(CAST(ascii(substr(country, 1, 1)) AS VARCHAR) || CAST(ascii(substr(country, 2, 1)) AS VARCHAR) AS INTEGER) AS country_code,
  country || CAST(year AS VARCHAR) || '_' || CAST(year AS VARCHAR) AS survey_folder
FROM p
