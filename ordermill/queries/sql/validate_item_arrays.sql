SELECT file_id, record_number, order_id, fault AS reason FROM delivered WHERE fault IS NOT NULL
