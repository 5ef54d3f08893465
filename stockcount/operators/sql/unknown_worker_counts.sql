SELECT stage, worker_id, count(*) AS n, min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts
FROM counts c WHERE NOT EXISTS (SELECT 1 FROM workers w WHERE w.worker_id = c.worker_id)
GROUP BY stage, worker_id
