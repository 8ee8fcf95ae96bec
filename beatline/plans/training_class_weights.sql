-- Inverse-frequency class weights of the valid distinct train beats, summing to one.
WITH raw AS (SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_train),
keys AS (
    SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target FROM raw
    WHERE target IN (0, 1, 2, 3, 4) AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
),
counts AS (SELECT target, count(*) AS n FROM keys GROUP BY target)
SELECT target, n, (1.0 / n) / sum(1.0 / n) OVER () AS weight FROM counts
