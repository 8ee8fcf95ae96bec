-- Rows per split and class of the five-class dataset, with each class's share of its split.
WITH labels AS (
    SELECT 'train' AS split, CAST(target AS BIGINT) AS target FROM arrhythmia_train
    UNION ALL
    SELECT 'test' AS split, CAST(target AS BIGINT) AS target FROM arrhythmia_test
)
SELECT split, target, count(*) AS n,
       CAST(sum(count(*)) OVER (PARTITION BY split) AS BIGINT) AS split_rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM labels GROUP BY split, target
