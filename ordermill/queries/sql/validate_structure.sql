UNPIVOT (
    SELECT
        load_id,
        (count(file_id) = 0)::BIGINT AS no_files,
        count(*) FILTER (verdict = 'encoding') AS encoding,
        count(*) FILTER (verdict = 'header') AS header,
        count(*) FILTER (verdict = 'no_rows') AS no_rows,
        coalesce(sum(malformed_records) FILTER (verdict <> 'header'), 0)::BIGINT AS malformed
    FROM snapshot_loads LEFT JOIN inspected USING (load_id)
    GROUP BY ALL
) ON COLUMNS(* EXCLUDE (load_id)) INTO NAME rule VALUE failures
