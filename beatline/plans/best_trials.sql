-- Best trial of each sweep by recall (highest first, ties by smaller trial id), skipping missing recall.
WITH lines AS (SELECT DISTINCT * FROM trial_reports),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, trial_id
                                 ORDER BY training_iteration DESC, timestamp DESC, time_total_s DESC) AS rn,
           count(*) OVER (PARTITION BY experiment, trial_id) AS reports
    FROM lines
), finals AS (SELECT * FROM ranked WHERE rn = 1),
trials AS (
    SELECT p.experiment, split_part(p.trial_dir, '_', 2) AS trial_id, p.trial_dir, p.dropout, p.hidden_size,
           p.num_blocks, p.num_heads, p.num_layers, p.output_size,
           CASE WHEN isnan(f.loss) THEN NULL ELSE f.loss END AS loss,
           CASE WHEN isnan(f.recall) THEN NULL ELSE f.recall END AS recall,
           CASE WHEN isnan(f.accuracy) THEN NULL ELSE f.accuracy END AS accuracy,
           f.training_iteration, f.time_total_s, to_timestamp(f.timestamp) AS reported_at,
           f.experiment IS NOT NULL AS reported
    FROM trial_params p LEFT JOIN finals f
      ON f.experiment = p.experiment AND f.trial_id = split_part(p.trial_dir, '_', 2)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY recall DESC, trial_id ASC) AS rk
    FROM trials WHERE recall IS NOT NULL
)
SELECT experiment, CAST(rk AS INTEGER) AS rank, trial_id, recall AS value, hidden_size, dropout, num_blocks, num_heads, num_layers
FROM ordered WHERE rk <= 1
