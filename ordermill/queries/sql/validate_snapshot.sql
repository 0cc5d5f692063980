SELECT
    file_id, load_id, verdict,
    if(verdict = 'header', NULL, first_bad) AS bad_record,
    if(verdict = 'ok', data_records, NULL) AS source_rows,
    sha256
FROM inspected
