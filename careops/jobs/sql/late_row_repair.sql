-- The records whose newest row no run took.
SELECT dataset, id AS raw_id, if(bool_or(is_taken), 'stale', 'missing') AS defect,
    max(_loaded_at) FILTER (is_taken) AS stored_loaded_at, max(_loaded_at) AS repaired_loaded_at,
    last(_source_file ORDER BY _loaded_at, record_no, _source_file) AS repaired_source_file
FROM offered_rows
GROUP BY dataset, id
HAVING NOT last(is_taken ORDER BY _loaded_at, record_no, _source_file)
