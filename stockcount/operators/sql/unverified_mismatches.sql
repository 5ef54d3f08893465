SELECT location, product_id, worker_id, start_ts, end_ts, system_qty, real_qty
FROM counts s WHERE stage = 'SBC' AND verdict = 'mismatch' AND NOT EXISTS (
  SELECT 1 FROM tasks t WHERE t.location = s.location AND t.product_id = s.product_id
   AND t.first_start_ts BETWEEN s.end_ts AND s.end_ts + INTERVAL 24 HOUR)
