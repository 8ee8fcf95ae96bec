-- Successive-halving decisions (recall, max, grace 1, factor 3, max_t 5) per rung report in timestamp order.
WITH lines AS (SELECT DISTINCT * FROM trial_reports),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, trial_id, training_iteration ORDER BY timestamp DESC) AS rn
    FROM lines
), reports AS (
    SELECT experiment, trial_id, training_iteration, timestamp,
           CASE WHEN isnan(recall) THEN NULL ELSE recall END AS metric
    FROM latest WHERE rn = 1 AND (training_iteration IN (1, 3) OR training_iteration >= 5)
), decided AS (
    SELECT *, CASE WHEN training_iteration < 5 THEN quantile_cont(metric, 2.0 / 3.0) OVER (
                  PARTITION BY experiment, training_iteration ORDER BY timestamp, trial_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS cutoff
    FROM reports
)
SELECT experiment, trial_id, CAST(training_iteration AS INTEGER) AS iteration, metric, cutoff,
       CASE WHEN training_iteration >= 5 THEN true ELSE coalesce(metric < cutoff, false) END AS stopped,
       CASE WHEN training_iteration >= 5 THEN 'max_t' WHEN coalesce(metric < cutoff, false) THEN 'rung' END AS reason
FROM decided
