-- Running loss and accuracy within each epoch at every 200th step.
WITH d AS (SELECT DISTINCT * FROM step_metrics),
m AS (SELECT *, max(logged_at) OVER (PARTITION BY run, epoch, step) AS latest, count(*) OVER (PARTITION BY run, epoch, step) AS attempts FROM d),
l AS (SELECT * FROM m WHERE logged_at = latest),
ok AS (SELECT run, epoch, step FROM l GROUP BY 1, 2, 3 HAVING count(*) = 1),
res AS (SELECT l.run, l.epoch, l.step, n_rows, loss, n_correct, logged_at, CAST(attempts AS INTEGER) AS attempts FROM l JOIN ok USING (run, epoch, step)),
w AS (SELECT run, epoch, step,
  avg(loss) OVER (PARTITION BY run, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_loss,
  sum(n_correct) OVER (PARTITION BY run, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n_rows) OVER (PARTITION BY run, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_accuracy,
  sum(n_rows) OVER (PARTITION BY run, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_seen FROM res)
SELECT run, epoch, step, running_loss, running_accuracy, CAST(n_seen AS BIGINT) AS n_seen FROM w WHERE step % 200 = 0
