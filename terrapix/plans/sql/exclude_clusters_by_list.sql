-- Survey ids not in the no_features list with their number of survey rows.
SELECT dhsid AS cluster_id, count(*) AS n_rows FROM survey_clusters
WHERE dhsid NOT IN (SELECT upper(trim(dhsid)) FROM id_lists WHERE list_name = 'no_features') GROUP BY 1
