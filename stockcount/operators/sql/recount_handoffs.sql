SELECT prev_worker_id, worker_id, count(*) AS steps,
  count(*) FILTER (WHERE qty_change IS NOT NULL AND qty_change <> 0) AS changed,
  count(*) FILTER (WHERE prev_verdict = 'mismatch' AND verdict = 'ok') AS overturned,
  count(*) FILTER (WHERE prev_verdict = 'mismatch' AND verdict = 'mismatch') AS confirmed
FROM steps GROUP BY ALL
