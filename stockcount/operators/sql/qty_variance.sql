SELECT stage, location, product_id, worker_id, start_ts, qty_diff, direction, is_error, qty_mismatch FROM acounts
