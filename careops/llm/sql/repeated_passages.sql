-- Every window of 50 words beside the smallest id that has it.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS said
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= total
), removed AS (
    SELECT DISTINCT doc_id, place + unnest(range(50)) AS place
    FROM (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY said) < doc_id)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM numbered ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remains USING (doc_id)
