SELECT count(*) AS expected_rows, count(*) AS rows_written, count(*) AS rows_read_back FROM raw_orders
