SELECT count(*) AS mismatching_orders FROM unreconciled_by_text
