-- Each trial's final report line as a typed export row (configuration flattened, tag from the trial folder).
WITH lines AS (SELECT DISTINCT * FROM trial_reports),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, trial_id
                                 ORDER BY training_iteration DESC, timestamp DESC, time_total_s DESC) AS rn
    FROM lines
), finals AS (
    SELECT *, regexp_extract(trial_dir, '^train_[^_]+_(.*)_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}$', 1) AS tag
    FROM ranked WHERE rn = 1
)
SELECT 'results_export.csv' AS export_file, tag AS experiment_tag,
       TRY_CAST(split_part(tag, '_', 1) AS INTEGER) AS trial_n,
       CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss,
       CASE WHEN isnan(recall) THEN NULL ELSE recall END AS recall,
       CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END AS accuracy,
       CASE WHEN isnan(time_total_s) THEN NULL ELSE time_total_s END AS time_total_s,
       to_timestamp(timestamp) AS reported_at, done, training_iteration, pid,
       try_strptime(date, '%Y-%m-%d_%H-%M-%S') AS started,
       config.hidden_size AS hidden_size, config.dropout AS dropout, config.output_size AS output_size,
       config.num_blocks AS num_blocks, config.num_heads AS num_heads, config.num_layers AS num_layers
FROM finals
