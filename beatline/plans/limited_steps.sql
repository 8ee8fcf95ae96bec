-- Batches of 32 valid distinct train beats capped at five epochs of floor(B / 5) steps.
WITH raw AS (SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_train),
keys AS (
    SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target FROM raw
    WHERE target IN (0, 1, 2, 3, 4) AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
),
ranked AS (SELECT beat_id, row_number() OVER (ORDER BY beat_id) - 1 AS rk, count(*) OVER () AS n FROM keys),
batched AS (SELECT beat_id, rk // 32 AS batch_id, CAST(floor(ceil(n / 32.0) / 5.0) AS BIGINT) AS steps FROM ranked)
SELECT beat_id, CAST(batch_id AS BIGINT) AS batch_id, CAST(batch_id // steps AS INTEGER) AS epoch,
       CAST(batch_id % steps AS INTEGER) AS step
FROM batched WHERE steps > 0 AND batch_id < 5 * steps
