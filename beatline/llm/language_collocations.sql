-- The 2,000 strongest phrases of two or three words in each language.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), runs AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), places AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM runs
), phrases AS (
    SELECT lang, w[i:i + k - 1] AS phrase, k, count(*) AS a
    FROM places, range(1, 4) AS lengths(k) WHERE i + k - 1 <= len(w) GROUP BY ALL
), candidates AS (
    SELECT * FROM phrases WHERE k > 1 AND a >= 10
), cuts AS (
    SELECT c.lang, c.phrase, c.a, c.k, p.k AS cut, p.a AS l, r.a AS r,
           ((1000000::HUGEINT * c.a * c.a) // (p.a::HUGEINT * r.a))::BIGINT AS score
    FROM candidates c JOIN phrases p ON p.lang = c.lang AND p.k < c.k AND p.phrase = c.phrase[1:p.k]
    JOIN phrases r ON r.lang = c.lang AND r.k = c.k - p.k AND r.phrase = c.phrase[p.k + 1:c.k]
), worst AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
), inner_pairs AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, a AS longer FROM candidates WHERE k = 3
), kept AS (
    SELECT * FROM worst w WHERE NOT EXISTS (
        SELECT 1 FROM inner_pairs p WHERE p.lang = w.lang AND p.phrase = w.phrase AND 100 * p.longer >= 50 * w.a)
), sizes AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM runs GROUP BY lang
)
SELECT lang, row_number() OVER best AS rank, array_to_string(phrase, ' ') AS phrase, a, l, r, n, score
FROM kept JOIN sizes USING (lang)
WINDOW best AS (PARTITION BY lang ORDER BY score DESC, a DESC, encode(array_to_string(phrase, ' ')))
QUALIFY rank <= 2000
