SELECT raw.customer_phone, count(*) AS records, typed.customer_phone AS cleaned_phone FROM typed GROUP BY ALL
