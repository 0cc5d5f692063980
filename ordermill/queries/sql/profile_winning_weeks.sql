SELECT code AS product_id, count(*) AS weeks_as_top_seller FROM raw_leaders GROUP BY ALL
