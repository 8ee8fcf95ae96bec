-- Block means of per-batch training loss over blocks of 2000 steps.
WITH d AS (SELECT DISTINCT * FROM run_metrics),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY ts DESC, value DESC) AS rn FROM d),
h AS (SELECT run_id, key, step, value, ts FROM r WHERE rn = 1)
SELECT run_id, CAST(floor(step / 2000) AS BIGINT) AS block, count(*) AS n,
       avg(value) FILTER (WHERE value <> 'nan'::DOUBLE) AS loss, min(step) AS first_step, max(step) AS last_step
FROM h WHERE key = 'batch_loss'
GROUP BY run_id, floor(step / 2000)
