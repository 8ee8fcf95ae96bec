-- Stored metric history: one row per run, key and step with the latest logged value, and the run's experiment.
WITH d AS (SELECT DISTINCT * FROM run_metrics),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY ts DESC, value DESC) AS rn FROM d),
h AS (SELECT run_id, key, step, value, ts FROM r WHERE rn = 1)
SELECT h.run_id, x.experiment, h.key, h.step, h.value, h.ts
FROM h LEFT JOIN (SELECT DISTINCT run_id, experiment FROM runs) x ON x.run_id = h.run_id
