-- Every measure and every rule for every document.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS said
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, place + unnest([0, 1, 2]) AS covered
        FROM (FROM windows QUALIFY count(said) OVER (PARTITION BY doc_id, said) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 10 * len(regexp_extract_all(body, '\p{Lu}')) <= 3 * word_chars
        AND 10 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= 6 * word_chars
        AND NOT regexp_matches(body, '[Ll]orem [Ii]psum') AS kept
FROM split LEFT JOIN repeats USING (doc_id)
