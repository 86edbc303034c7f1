-- Row count, mean squared error and Pearson correlation of every regression evaluation.
WITH d AS (SELECT DISTINCT * FROM val_regression)
SELECT run, epoch, step, count(*) AS n, avg((output - target) * (output - target)) AS mse,
  CASE WHEN stddev_pop(output) > 0 AND stddev_pop(target) > 0 THEN covar_pop(output, target) / (stddev_pop(output) * stddev_pop(target)) END AS correlation
FROM d GROUP BY 1, 2, 3
