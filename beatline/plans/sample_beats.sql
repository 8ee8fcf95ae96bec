-- Exactly floor(0.7 n) valid distinct train beats, ranked by the seeded hash draw.
WITH raw AS (SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_train),
keys AS (
    SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target FROM raw
    WHERE target IN (0, 1, 2, 3, 4) AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
),
ranked AS (
    SELECT beat_id, target, row_number() OVER (ORDER BY ('0x' || substr(md5('42:sample:' || beat_id), 1, 8))::BIGINT / 4294967296.0, beat_id) - 1 AS rk,
           count(*) OVER () AS n
    FROM keys
)
SELECT beat_id, target FROM ranked WHERE rk < floor(0.7 * n)
