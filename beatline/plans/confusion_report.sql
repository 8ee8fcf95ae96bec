-- Confusion counts and row shares of every stored five-class linear head on the valid distinct test beats.
WITH raw AS (
    SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_test
), beats AS (
    SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target, x FROM raw
    WHERE target IN (0, 1, 2, 3, 4)
      AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
), heads AS (
    SELECT DISTINCT w.model_id, w."values" AS w, b."values" AS b
    FROM model_weights w JOIN model_weights b ON w.model_id = b.model_id
    WHERE w.tensor = 'head.weight' AND b.tensor = 'head.bias' AND w.shape = [5, 187]
), scored AS (
    SELECT h.model_id, s.beat_id, s.target,
           list_transform(range(5), lambda c: CAST(h.b[c + 1] AS DOUBLE) + list_sum(
               list_transform(range(187), lambda i: CAST(h.w[c * 187 + i + 1] AS DOUBLE) * CAST(s.x[i + 1] AS DOUBLE)))) AS z
    FROM beats s, heads h
), predicted AS (
    SELECT model_id, target, CAST(list_position(z, list_max(z)) - 1 AS BIGINT) AS prediction FROM scored
), cells AS (
    SELECT model_id, target, prediction, count(*) AS n FROM predicted GROUP BY ALL
), classes AS (
    SELECT model_id, target AS cls FROM cells UNION SELECT model_id, prediction FROM cells
), dense AS (
    SELECT t.model_id, t.cls AS target, p.cls AS prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM classes t JOIN classes p ON t.model_id = p.model_id
    LEFT JOIN cells c ON c.model_id = t.model_id AND c.target = t.cls AND c.prediction = p.cls
)
SELECT model_id, target, prediction, n,
       CASE WHEN sum(n) OVER (PARTITION BY model_id, target) > 0
            THEN n / sum(n) OVER (PARTITION BY model_id, target) END AS share
FROM dense
