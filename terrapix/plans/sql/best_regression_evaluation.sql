-- Lowest mean squared error per regression run, earliest on ties.
WITH d AS (SELECT DISTINCT * FROM val_regression),
e AS (SELECT run, epoch, step, avg((output - target) * (output - target)) AS mse FROM d GROUP BY 1, 2, 3),
ix AS (SELECT *, CAST(row_number() OVER (PARTITION BY run ORDER BY epoch, step) - 1 AS INTEGER) AS eval_idx FROM e)
SELECT run, eval_idx, epoch, step, mse FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY mse, eval_idx) AS rn FROM ix) WHERE rn = 1
