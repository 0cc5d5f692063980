-- The delivered files cut into records and fields, and the verdict on each file and load.
dialect AS (SELECT '(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)' AS field),
texts AS (
    SELECT
        file_id, load_id, content, field,
        regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text,
        field || '(?:,' || field || ')*(?:\r\n?|\n|$)' AS record_pattern,
        list_filter(regexp_extract_all(text, record_pattern || '|(?s:.+)'), lambda record: record <> '') AS records
    FROM (SELECT *, (FROM dialect) AS field FROM snapshot_files)
),
split AS (
    SELECT
        file_id, load_id, record_number,
        list_transform(
            if(
                regexp_full_match(record, record_pattern),
                regexp_extract_all(',' || regexp_replace(record, '(\r\n?|\n)$', ''), ',(' || field || ')', 1),
                []
            ),
            lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        ) AS cells,
        CASE
            WHEN len(cells) <> 8 THEN 'malformed'
            WHEN NOT json_valid(cells[8]) THEN 'invalid_json'
            WHEN json_array_length(cells[8]) = 0 THEN 'not_array'
        END AS fault
    FROM (
        SELECT
            file_id, load_id, field, record_pattern,
            unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_number
        FROM texts
    )
),
inspected AS (
    SELECT
        file_id, load_id, sha256(content) AS sha256, octet_length(content) AS size_bytes,
        len(records) - 1 AS data_records, malformed_records, first_bad,
        CASE
            WHEN text IS NULL THEN 'encoding'
            WHEN has_header IS NOT TRUE THEN 'header'
            WHEN data_records = 0 THEN 'no_rows'
            ELSE coalesce(first_fault, 'ok')
        END AS verdict
    FROM texts
    LEFT JOIN (
        SELECT
            file_id,
            bool_or(record_number = 0 AND cells = [
                'customer_id', 'customer_name', 'customer_phone', 'customer_email',
                'order_id', 'order_date', 'order_total', 'order_items'
            ]) AS has_header,
            count(*) FILTER (record_number > 0 AND fault = 'malformed') AS malformed_records,
            min(record_number) FILTER (record_number > 0 AND fault IS NOT NULL) AS first_bad,
            arg_min(fault, record_number) FILTER (record_number > 0 AND fault IS NOT NULL) AS first_fault
        FROM split
        GROUP BY ALL
    ) USING (file_id)
),
delivered AS (
    SELECT
        file_id, load_id, record_number,
        cells[1] AS customer_id, cells[2] AS customer_name, cells[3] AS customer_phone, cells[4] AS customer_email,
        cells[5] AS order_id, cells[6] AS order_date, cells[7] AS order_total, cells[8] AS order_items,
        fault
    FROM split
    WHERE record_number > 0
        AND file_id IN (SELECT file_id FROM inspected WHERE verdict <> 'header' AND malformed_records = 0)
),
requests AS (
    SELECT
        load_id, requested_at, source_kind,
        count(file_id) AS files,
        count(*) FILTER (verdict <> 'ok') AS bad_files,
        CASE WHEN files = 0 OR bad_files > 0 THEN 'rejected' WHEN validate_only THEN 'validated' ELSE 'published' END
            AS status,
        if(status = 'rejected', NULL, sum(data_records))::BIGINT AS source_rows,
        list(sha256 ORDER BY sha256) AS digests
    FROM snapshot_loads LEFT JOIN inspected USING (load_id)
    GROUP BY load_id, requested_at, source_kind, validate_only
)
