-- Each distinct report line with its sweep's best recall among lines stamped no later (ties: earliest, smallest id).
WITH lines AS (SELECT DISTINCT * FROM trial_reports),
cands AS (
    SELECT l.experiment, l.trial_id, l.training_iteration, l.timestamp,
           e.trial_id AS best_trial_id, e.recall AS best_recall,
           row_number() OVER (PARTITION BY l.experiment, l.trial_id, l.training_iteration, l.timestamp, l.recall,
                                           l.loss, l.accuracy, l.time_total_s, l.pid, l.date, l.done,
                                           l.time_this_iter_s, l.time_since_restore, l.iterations_since_restore
                              ORDER BY e.recall DESC, e.timestamp ASC, e.trial_id ASC) AS rn
    FROM lines l LEFT JOIN lines e
      ON e.experiment = l.experiment AND e.timestamp <= l.timestamp AND e.recall IS NOT NULL AND NOT isnan(e.recall)
)
SELECT experiment, trial_id, training_iteration, to_timestamp(timestamp) AS reported_at, best_recall, best_trial_id
FROM cands WHERE rn = 1
