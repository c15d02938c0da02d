-- Every phrase of up to five words is listed and counted.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, gram, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS gram
        FROM pieces, range(1, 6) AS sizes (size)
    )
    GROUP BY ALL
    HAVING f >= 100
), absorbed AS (
    SELECT lang, gram[start:start + size - 1] AS gram, f
    FROM counts, range(1, 5) AS starts (start), range(2, 5) AS sizes (size)
    WHERE size < len(counts.gram) AND start + size - 1 <= len(counts.gram)
), scored AS (
    SELECT whole.lang, array_to_string(whole.gram, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS cut FROM counts ANTI JOIN absorbed USING (lang, gram, f)) whole
    JOIN counts head ON head.lang = whole.lang AND head.gram = whole.gram[:cut]
    JOIN counts rest ON rest.lang = whole.lang AND rest.gram = whole.gram[cut + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) sizes ON sizes.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.gram ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
