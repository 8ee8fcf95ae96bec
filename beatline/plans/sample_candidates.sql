-- Ten candidates of the cnn_blocks space, one hash draw per candidate and parameter, mapped by the parameter's kind.
WITH sp AS (SELECT DISTINCT space, param, kind, low, high, options FROM search_space WHERE space = 'cnn_blocks'),
c AS (SELECT CAST(range AS INTEGER) AS candidate FROM range(10)),
d AS (
    SELECT candidate, param, kind, low, high, options,
           ('0x' || substr(md5('42:cnn_blocks:' || param || ':' || candidate), 1, 8))::BIGINT / 4294967296.0 AS u
    FROM c, sp
)
SELECT candidate, param, kind,
       CASE kind
         WHEN 'randint' THEN floor(low + u * (high - low))
         WHEN 'uniform' THEN low + u * (high - low)
         WHEN 'loguniform' THEN exp(ln(low) + u * (ln(high) - ln(low)))
         WHEN 'choice' THEN options[CAST(floor(u * len(options)) AS INTEGER) + 1]
         WHEN 'pow2' THEN pow(2, floor(low + u * (high - low)))
         ELSE low END AS value
FROM d
