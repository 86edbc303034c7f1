-- Dense alphabetical index of each country with its numeric character code.
WITH c AS (SELECT DISTINCT substr(dhsid, 1, 2) AS country FROM survey_clusters)
SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS country_index,
  CAST(CAST(ascii(substr(country, 1, 1)) AS VARCHAR) || CAST(ascii(substr(country, 2, 1)) AS VARCHAR) AS INTEGER) AS country_code
FROM c
