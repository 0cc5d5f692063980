SELECT count(*) AS exact_total_mismatches FROM typed WHERE (order_total = own_total) IS NOT TRUE
