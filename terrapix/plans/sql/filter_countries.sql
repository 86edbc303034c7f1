-- Survey rows of countries KQ, ZM and LV (case-insensitive), unchanged.
SELECT * FROM survey_clusters WHERE upper(substr(dhsid, 1, 2)) IN ('KQ', 'ZM', 'LV')
