-- Inverse-distance-weighted recall surface over hidden size and block count on a 250 x 250 grid, in 20 bands.
WITH raw AS (SELECT DISTINCT * FROM trial_exports),
typed AS (
    SELECT TRY_CAST(config_hidden_size AS DOUBLE) AS x, TRY_CAST(config_num_blocks AS DOUBLE) AS y,
           TRY_CAST(recall AS DOUBLE) AS z
    FROM raw
), pts AS (
    SELECT x, y, avg(z) AS z FROM typed
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
    GROUP BY x, y
), bounds AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts HAVING count(*) > 0),
grid AS (
    SELECT ix, iy, x0 + (x1 - x0) * ix / 249.0 AS gx, y0 + (y1 - y0) * iy / 249.0 AS gy, x0, x1, y0, y1
    FROM bounds, range(250) t(ix), range(250) u(iy)
), pairs AS (
    SELECT g.ix, g.iy, g.gx, g.gy, p.z,
           power(CASE WHEN g.x1 > g.x0 THEN (p.x - g.gx) / (g.x1 - g.x0) ELSE 0 END, 2)
         + power(CASE WHEN g.y1 > g.y0 THEN (p.y - g.gy) / (g.y1 - g.y0) ELSE 0 END, 2) AS d2
    FROM grid g, pts p
), surf AS (
    SELECT ix, iy, gx AS x, gy AS y,
           coalesce(max(CASE WHEN d2 = 0 THEN z END),
                    sum(CASE WHEN d2 > 0 THEN z / d2 ELSE 0 END) / sum(CASE WHEN d2 > 0 THEN 1 / d2 ELSE 0 END)) AS z
    FROM pairs GROUP BY ix, iy, gx, gy
)
SELECT CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy, x, y, z,
       CAST(CASE WHEN max(z) OVER () = min(z) OVER () THEN 1
            ELSE least(20, 1 + floor(20 * (z - min(z) OVER ()) / (max(z) OVER () - min(z) OVER ()))) END AS INTEGER) AS band
FROM surf
