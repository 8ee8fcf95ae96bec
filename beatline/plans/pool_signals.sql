-- 2 x 2 maximum pooling of each distinct test beat's 16 x 12 image; a block with null or NaN gives null.
WITH beats AS (SELECT DISTINCT beat_id, list_concat(list_value(*COLUMNS('^s[0-9]{3}$')), [0, 0, 0, 0, 0]::FLOAT[]) AS p FROM arrhythmia_test),
cells AS (SELECT beat_id, p, unnest(range(48)) AS k FROM beats),
blocks AS (
    SELECT beat_id, k // 6 AS r, k % 6 AS c,
           [p[(k // 6) * 24 + (k % 6) * 2 + 1], p[(k // 6) * 24 + (k % 6) * 2 + 2],
            p[(k // 6) * 24 + (k % 6) * 2 + 13], p[(k // 6) * 24 + (k % 6) * 2 + 14]]::DOUBLE[] AS b
    FROM cells
)
SELECT beat_id, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
       CASE WHEN list_bool_or(list_transform(b, lambda v: v IS NULL OR isnan(v))) THEN NULL ELSE list_max(b) END AS value
FROM blocks
