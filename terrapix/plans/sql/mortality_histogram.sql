-- Under-5 mortality histogram over 0..50 in 30 bins, with counts relative to the largest.
WITH d AS (SELECT DISTINCT * FROM survey_clusters),
v AS (SELECT under5_mortality_rate AS x FROM d WHERE under5_mortality_rate IS NOT NULL AND NOT isnan(under5_mortality_rate)
      AND under5_mortality_rate >= 0 AND under5_mortality_rate <= 50),
bins AS (SELECT CAST(i AS INTEGER) AS bin, 0 + i * (50.0 / 30) AS lower, 0 + (i + 1) * (50.0 / 30) AS upper FROM range(30) t(i)),
c AS (SELECT b.bin, b.lower, b.upper, count(v.x) AS count FROM bins b LEFT JOIN v
      ON (v.x >= b.lower AND v.x < b.upper) OR (b.bin = 29 AND v.x >= b.lower) GROUP BY 1, 2, 3)
SELECT bin, lower, upper, count, CASE WHEN max(count) OVER () > 0 THEN count / max(count) OVER () ELSE 0.0 END AS relative FROM c
