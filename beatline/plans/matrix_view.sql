-- Every test signal padded to 192 and cut row-major into a 1 x 16 x 12 image.
WITH raw AS (SELECT beat_id, list_concat(list_value(*COLUMNS('^s[0-9]{3}$')), [0, 0, 0, 0, 0]::FLOAT[]) AS p FROM arrhythmia_test)
SELECT beat_id, [list_transform(range(16), lambda r: p[r * 12 + 1 : r * 12 + 12])] AS x FROM raw
