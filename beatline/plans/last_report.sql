-- Each trial's final report: highest iteration, then latest timestamp, then largest total time.
WITH lines AS (SELECT DISTINCT * FROM trial_reports),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, trial_id
                                 ORDER BY training_iteration DESC, timestamp DESC, time_total_s DESC) AS rn,
           count(*) OVER (PARTITION BY experiment, trial_id) AS reports
    FROM lines
), finals AS (SELECT * FROM ranked WHERE rn = 1)
SELECT experiment, trial_id, training_iteration,
       CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss,
       CASE WHEN isnan(recall) THEN NULL ELSE recall END AS recall,
       CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END AS accuracy,
       to_timestamp(timestamp) AS reported_at, CAST(reports AS BIGINT) AS reports
FROM finals
