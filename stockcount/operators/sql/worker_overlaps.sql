-- Pairs of one worker's counts overlapping strictly in time; a is the count
-- with the smaller (start, end, stage, location, product).
WITH c AS (
  SELECT worker_id, stage, location, product_id, start_ts, end_ts,
         row_number() OVER (ORDER BY worker_id, start_ts, end_ts, stage, location, product_id) AS rid
  FROM counts WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts
)
SELECT a.worker_id, a.stage AS a_stage, a.location AS a_location, a.product_id AS a_product_id,
       a.start_ts AS a_start_ts, a.end_ts AS a_end_ts,
       b.stage AS b_stage, b.location AS b_location, b.product_id AS b_product_id,
       b.start_ts AS b_start_ts, b.end_ts AS b_end_ts
FROM c a JOIN c b ON a.worker_id = b.worker_id AND a.rid < b.rid
 AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
