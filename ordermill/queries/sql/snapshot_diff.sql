WITH sides AS (
    SELECT order_id, to_json(raw) AS texts, false AS is_current FROM prior_typed WHERE order_id IS NOT NULL
    UNION ALL
    SELECT order_id, to_json(raw), true FROM typed WHERE order_id IS NOT NULL
),
one_sided AS (
    SELECT DISTINCT order_id, field, list_position(json_keys(any_value(texts)), field) AS place
    FROM (SELECT *, unnest(json_keys(texts)) AS field FROM sides)
    GROUP BY order_id, field, json_extract_string(texts, field)
    HAVING count(DISTINCT is_current) = 1
),
differing AS (
    SELECT order_id, count(*) FILTER (NOT is_current) AS prior_rows, count(*) FILTER (is_current) AS current_rows
    FROM sides
    GROUP BY ALL
    HAVING list(texts ORDER BY texts) FILTER (is_current)
        IS DISTINCT FROM list(texts ORDER BY texts) FILTER (NOT is_current)
)
SELECT
    order_id,
    CASE WHEN prior_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    prior_rows,
    current_rows,
    if(change_kind = 'changed', coalesce(fields, ''), NULL) AS changed_fields
FROM differing
LEFT JOIN (SELECT order_id, string_agg(field, ',' ORDER BY place) AS fields FROM one_sided GROUP BY ALL) USING (order_id)
