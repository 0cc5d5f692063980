SELECT
    product_id,
    count(*) FILTER (in_report) AS weeks_as_top_seller,
    count(*) FILTER (NOT in_report) AS raw_weeks,
    weeks_as_top_seller = raw_weeks AS agrees
FROM (
    SELECT product_id, true AS in_report FROM weekly WHERE is_top_seller = 1
    UNION ALL
    SELECT code, false FROM raw_leaders
)
GROUP BY product_id
