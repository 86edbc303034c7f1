-- Latest attempt of each step after exact repeats are counted once; ties at the latest time left out.
WITH d AS (SELECT DISTINCT * FROM step_metrics),
m AS (SELECT *, max(logged_at) OVER (PARTITION BY run, epoch, step) AS latest, count(*) OVER (PARTITION BY run, epoch, step) AS attempts FROM d),
l AS (SELECT * FROM m WHERE logged_at = latest),
ok AS (SELECT run, epoch, step FROM l GROUP BY 1, 2, 3 HAVING count(*) = 1),
res AS (SELECT l.run, l.epoch, l.step, n_rows, loss, n_correct, logged_at, CAST(attempts AS INTEGER) AS attempts FROM l JOIN ok USING (run, epoch, step))
SELECT * FROM res
