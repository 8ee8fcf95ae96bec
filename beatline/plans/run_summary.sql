-- Each run's final value of every per-epoch metric with its model, dataset and status.
WITH d AS (SELECT DISTINCT * FROM run_metrics),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY ts DESC, value DESC) AS rn FROM d),
h AS (SELECT run_id, key, step, value, ts FROM r WHERE rn = 1),
last AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC) AS k FROM h WHERE key <> 'batch_loss'
)
SELECT l.run_id, l.key, u.model, u.dataset, u.status, l.step AS last_step, l.value
FROM last l JOIN runs u ON u.run_id = l.run_id WHERE l.k = 1
