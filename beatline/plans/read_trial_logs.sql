-- Every report line as a flat typed row.
SELECT experiment, trial_id, training_iteration,
       CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss,
       CASE WHEN isnan(recall) THEN NULL ELSE recall END AS recall,
       CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END AS accuracy,
       to_timestamp(timestamp) AS reported_at,
       try_strptime(date, '%Y-%m-%d_%H-%M-%S') AS local_time,
       time_total_s, pid, iterations_since_restore < training_iteration AS restored,
       config.hidden_size AS hidden_size, config.dropout AS dropout, config.output_size AS output_size,
       config.num_blocks AS num_blocks, config.num_heads AS num_heads, config.num_layers AS num_layers
FROM trial_reports
