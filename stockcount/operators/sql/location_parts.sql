SELECT stage, location, product_id, worker_id, start_ts, site, zone, bay, level, slot FROM acounts
