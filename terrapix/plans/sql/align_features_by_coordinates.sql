-- Survey and feature rows paired by coordinate rank (latitude, longitude, id), with whether the ids agree.
WITH f AS (SELECT DISTINCT dhsid, lat, lon FROM cluster_features),
s AS (SELECT DISTINCT dhsid, round_even(latnum * 10000, 0) / 10000 AS lat, round_even(longnum * 10000, 0) / 10000 AS lon
      FROM survey_clusters WHERE dhsid IN (SELECT dhsid FROM cluster_features)),
rs AS (SELECT row_number() OVER (ORDER BY lat, lon, dhsid) AS rank, dhsid AS survey_id FROM s),
rf AS (SELECT row_number() OVER (ORDER BY lat, lon, dhsid) AS rank, dhsid AS feature_id FROM f)
SELECT rank, survey_id, feature_id, survey_id = feature_id AS same FROM rs JOIN rf USING (rank)
