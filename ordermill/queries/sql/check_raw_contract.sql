SELECT unnest(raw) FROM typed WHERE bad_header
