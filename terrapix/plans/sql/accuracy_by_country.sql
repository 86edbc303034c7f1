-- Accuracy and balanced accuracy of each run's final evaluation per cluster country.
WITH d AS (SELECT DISTINCT * FROM val_logits),
p AS (SELECT *, CAST(CASE WHEN logits IS NOT NULL THEN list_position(logits, list_max(logits)) - 1 END AS INTEGER) AS prediction FROM d),
fin AS (SELECT run, max(CAST(epoch AS BIGINT) * 1000000000 + step) AS es FROM p GROUP BY 1),
r AS (SELECT p.*, substr(dhsid, 1, 2) AS country FROM p JOIN fin ON p.run = fin.run AND CAST(p.epoch AS BIGINT) * 1000000000 + p.step = fin.es WHERE prediction IS NOT NULL),
pc AS (SELECT run, country, label, count(*) AS n_k, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS c_k FROM r GROUP BY 1, 2, 3)
SELECT run, country, sum(n_k) AS n, sum(c_k) / sum(n_k) AS accuracy, avg(c_k / n_k) AS balanced_accuracy FROM pc GROUP BY 1, 2
