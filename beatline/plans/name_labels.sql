-- Class names of every test row of both datasets.
SELECT beat_id, 'arrhythmia' AS dataset, CAST(target AS BIGINT) AS target,
       ['N', 'S', 'V', 'F', 'Q'][CAST(target AS BIGINT) + 1] AS label
FROM arrhythmia_test
UNION ALL
SELECT beat_id, 'ptb' AS dataset, target,
       CASE WHEN target IS NULL THEN NULL WHEN target = 0 THEN 'normal' ELSE 'abnormal' END AS label
FROM ptb_test
