-- Each task with the latest first count of its shelf and product that ended
-- within 24 hours before the task began.
WITH s AS (
  SELECT location, product_id, worker_id, start_ts, end_ts, verdict, qty_diff
  FROM acounts WHERE stage = 'SBC' AND end_ts IS NOT NULL
), m AS (
  SELECT t.plan_id, t.location, t.product_id, t.first_start_ts, t.qty_diff AS task_qty_diff,
         t.is_error AS task_is_error, s.worker_id AS sbc_worker_id, s.start_ts AS sbc_start_ts,
         s.end_ts AS sbc_end_ts, s.verdict AS sbc_verdict, s.qty_diff AS sbc_qty_diff,
         row_number() OVER (PARTITION BY t.plan_id, t.location, t.product_id
                            ORDER BY s.end_ts DESC NULLS LAST, s.worker_id ASC NULLS LAST,
                                     s.start_ts DESC NULLS LAST,
                                     s.verdict ASC NULLS FIRST, s.qty_diff ASC NULLS FIRST) AS pos
  FROM tasks t LEFT JOIN s ON s.location = t.location AND s.product_id = t.product_id
   AND s.end_ts BETWEEN t.first_start_ts - INTERVAL 24 HOUR AND t.first_start_ts
)
SELECT plan_id, location, product_id, first_start_ts, sbc_worker_id, sbc_start_ts, sbc_end_ts,
       sbc_verdict, sbc_qty_diff, task_qty_diff, task_is_error
FROM m WHERE pos = 1
