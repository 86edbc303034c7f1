-- Survey ids in the review_hold list with their number of survey rows.
SELECT dhsid AS cluster_id, count(*) AS n_rows FROM survey_clusters
WHERE dhsid IN (SELECT upper(trim(dhsid)) FROM id_lists WHERE list_name = 'review_hold') GROUP BY 1
