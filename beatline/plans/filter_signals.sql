-- Each stored convolution stem (stride 2, one zero of padding) over each distinct padded test beat, per channel.
WITH beats AS (SELECT DISTINCT beat_id, list_concat(list_value(*COLUMNS('^s[0-9]{3}$')), [0, 0, 0, 0, 0]::FLOAT[]) AS p FROM arrhythmia_test),
stems AS (
    SELECT DISTINCT w.model_id, w.shape[1] AS h, w."values" AS w, b."values" AS b
    FROM model_weights w JOIN model_weights b ON w.model_id = b.model_id
    WHERE w.tensor = 'conv.weight' AND b.tensor = 'conv.bias' AND len(w.shape) = 3 AND w.shape[2] = 1 AND w.shape[3] = 3
), channels AS (SELECT model_id, unnest(range(h)) AS ch, w, b FROM stems)
SELECT c.model_id, s.beat_id, CAST(c.ch AS INTEGER) AS channel,
       CASE WHEN list_bool_or(list_transform(s.p, lambda v: v IS NULL OR isnan(v))) THEN NULL ELSE
       list_transform(range(96), lambda t: CAST(c.b[c.ch + 1] AS DOUBLE)
           + CAST(c.w[c.ch * 3 + 1] AS DOUBLE) * coalesce(CAST(s.p[2 * t] AS DOUBLE), 0)
           + CAST(c.w[c.ch * 3 + 2] AS DOUBLE) * CAST(s.p[2 * t + 1] AS DOUBLE)
           + CAST(c.w[c.ch * 3 + 3] AS DOUBLE) * CAST(s.p[2 * t + 2] AS DOUBLE)) END AS out
FROM beats s, channels c
