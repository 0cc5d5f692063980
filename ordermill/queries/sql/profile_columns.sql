SELECT
    relation,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_rows,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_rows,
    count(*) FILTER (regexp_matches(text, '^ | $') AND regexp_matches(text, '[^ ]')) AS padded_rows,
    count(DISTINCT text) AS distinct_values,
    min(length(text))::INTEGER AS min_length,
    max(length(text))::INTEGER AS max_length
FROM (
    SELECT 'raw_orders' AS relation, * FROM raw_orders
    UNION ALL
    SELECT 'raw_orders_prior', * FROM raw_orders_prior
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (relation))))
GROUP BY ALL
