SELECT count(*) - count(customer_email) AS invalid_emails FROM typed
