SELECT
    load_id,
    count(*) AS files,
    count(*) FILTER (verdict <> 'ok') AS bad_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    sum(if(verdict = 'ok', data_records, 0))::BIGINT AS staged_rows
FROM inspected
GROUP BY ALL
