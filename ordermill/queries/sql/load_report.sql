SELECT
    load_id, source_kind, status, files, bad_files, source_rows,
    if(status = 'published', source_rows, NULL) AS rows_loaded,
    last_value(if(status = 'published', load_id, NULL) IGNORE NULLS) OVER in_turn AS live_load_id,
    status = 'published' AND digests IS NOT DISTINCT FROM lag(digests) OVER by_status AS is_repeat
FROM requests
WINDOW in_turn AS (ORDER BY requested_at, load_id), by_status AS (PARTITION BY status ORDER BY requested_at, load_id)
