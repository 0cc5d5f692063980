SELECT * EXCLUDE (file_id, load_id, record_number, fault)
FROM delivered
WHERE load_id = (SELECT last(load_id ORDER BY requested_at, load_id) FROM requests WHERE status = 'published')
