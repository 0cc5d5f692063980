SELECT unnest(raw), bad_header, no_items, bad_item, bad_total, repeated_id FROM screened WHERE quarantined
