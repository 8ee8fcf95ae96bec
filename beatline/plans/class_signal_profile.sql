-- Per split, class and sample position: beat count, mean, sample standard deviation, minimum and
-- maximum amplitude over the valid distinct beats of the five-class dataset.
WITH raw AS (
    SELECT 'train' AS split, beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_train
    UNION ALL
    SELECT 'test', beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) FROM arrhythmia_test
), beats AS (
    SELECT DISTINCT split, beat_id, CAST(target AS BIGINT) AS target, x FROM raw
    WHERE target IN (0, 1, 2, 3, 4)
      AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
), points AS (
    SELECT split, target, p.i - 1 AS position, CAST(x[p.i] AS DOUBLE) AS v
    FROM beats, (SELECT unnest(range(1, 188)) AS i) p
)
SELECT split, target, CAST(position AS INTEGER) AS position,
       CAST(count(*) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM points
GROUP BY split, target, position
