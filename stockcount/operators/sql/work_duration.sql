SELECT stage, location, product_id, worker_id, start_ts, minutes, work_date, hour FROM acounts
