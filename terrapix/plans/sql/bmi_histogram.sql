-- Mean BMI histogram in 20 equal-width bins over the observed range of distinct rows.
WITH d AS (SELECT DISTINCT * FROM survey_clusters),
v AS (SELECT mean_bmi AS x FROM d WHERE mean_bmi IS NOT NULL AND NOT isnan(mean_bmi)),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS lower, lo + (i + 1) * ((hi - lo) / 20) AS upper FROM range(20) t(i), r),
c AS (SELECT b.bin, b.lower, b.upper, count(v.x) AS count FROM bins b LEFT JOIN v
      ON (v.x >= b.lower AND v.x < b.upper) OR (b.bin = 19 AND v.x >= b.lower) GROUP BY 1, 2, 3)
SELECT bin, lower, upper, count FROM c
