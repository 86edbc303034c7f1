-- The survey without its index leftover column.
SELECT dhsid, dhsyear, latnum, longnum, urban_rura, mean_bmi, median_bmi, under5_mortality_rate, fully_vaccinated_children_rate
FROM survey_clusters
