SELECT count(*) - count(customer_phone) AS missing_phones, count(*) - count(customer_email) AS missing_emails
FROM customers
