-- Rural and urban under-5 mortality histograms: ten bins of width 4 over 0..40.
WITH d AS (SELECT DISTINCT * FROM survey_clusters),
v AS (SELECT upper(trim(urban_rura)) AS f, under5_mortality_rate AS x FROM d
      WHERE upper(trim(urban_rura)) IN ('R', 'U') AND under5_mortality_rate IS NOT NULL AND NOT isnan(under5_mortality_rate)
      AND under5_mortality_rate >= 0 AND under5_mortality_rate <= 40),
bins AS (SELECT f.f AS urban_rural, CAST(i AS INTEGER) AS bin, i * 4.0 AS lower, (i + 1) * 4.0 AS upper
         FROM range(10) t(i), (VALUES ('R'), ('U')) f(f))
SELECT b.urban_rural, b.bin, b.lower, b.upper, count(v.x) AS count FROM bins b LEFT JOIN v
  ON v.f = b.urban_rural AND ((v.x >= b.lower AND v.x < b.upper) OR (b.bin = 9 AND v.x >= b.lower))
GROUP BY 1, 2, 3, 4
