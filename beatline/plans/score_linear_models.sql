-- Raw class scores and predicted class of every distinct test beat under each stored linear head of its class count.
WITH raw AS (
    SELECT 5 AS k, beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_test
    UNION ALL
    SELECT 2 AS k, beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM ptb_test
), beats AS (
    SELECT DISTINCT k, beat_id, x,
           list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v))) AS bad
    FROM raw
), heads AS (
    SELECT DISTINCT w.model_id, w.shape[1] AS k, w."values" AS w, b."values" AS b
    FROM model_weights w JOIN model_weights b ON w.model_id = b.model_id
    WHERE w.tensor = 'head.weight' AND b.tensor = 'head.bias' AND len(w.shape) = 2 AND w.shape[2] = 187
), scored AS (
    SELECT h.model_id, s.beat_id,
           CASE WHEN NOT s.bad THEN list_transform(range(h.k), lambda c: CAST(h.b[c + 1] AS DOUBLE) + list_sum(
               list_transform(range(187), lambda i: CAST(h.w[c * 187 + i + 1] AS DOUBLE) * CAST(s.x[i + 1] AS DOUBLE)))) END AS logits
    FROM beats s JOIN heads h ON s.k = h.k
)
SELECT model_id, beat_id, logits, CAST(list_position(logits, list_max(logits)) - 1 AS BIGINT) AS prediction FROM scored
