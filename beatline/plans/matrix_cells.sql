-- Row, column and value of every cell of each distinct test beat's 16 x 12 image.
WITH beats AS (SELECT DISTINCT beat_id, list_concat(list_value(*COLUMNS('^s[0-9]{3}$')), [0, 0, 0, 0, 0]::FLOAT[]) AS p FROM arrhythmia_test),
cells AS (SELECT beat_id, unnest(range(192)) AS k, unnest(p) AS value FROM beats)
SELECT beat_id, CAST(k // 12 AS INTEGER) AS r, CAST(k % 12 AS INTEGER) AS c, value FROM cells
