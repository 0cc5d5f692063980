SELECT raw.customer_email, count(*) AS records, typed.customer_email AS cleaned_email FROM typed GROUP BY ALL
