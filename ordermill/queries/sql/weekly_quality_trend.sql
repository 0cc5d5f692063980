SELECT
    week_start,
    count(*) AS order_rows,
    count_if(COLUMNS(['bad_header', 'no_items', 'bad_item', 'bad_total', 'repeated_id', 'quarantined']))::BIGINT,
    count(*) - count(customer_phone) AS missing_phones,
    count(*) - count(customer_email) AS missing_emails
FROM screened
GROUP BY week_start
