-- Distinct ids with coordinates rounded half to even on the binary value (3 digits).
SELECT DISTINCT dhsid AS cluster_id, round_even(latnum * 1000, 0) / 1000 AS lat, round_even(longnum * 1000, 0) / 1000 AS lon
FROM survey_clusters
