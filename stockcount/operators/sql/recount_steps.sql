-- Each recount row paired with the previous row of its task.
WITH o AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(worker_id) OVER w AS prev_worker_id,
    lag(verdict) OVER w AS prev_verdict,
    lag(real_qty) OVER w AS prev_real_qty,
    lag(end_ts) OVER w AS prev_end
  FROM acounts WHERE stage = 'CC'
  WINDOW w AS (PARTITION BY plan_id, location, product_id
               ORDER BY round_no NULLS FIRST, start_ts NULLS FIRST, end_ts NULLS FIRST, worker_id NULLS FIRST,
                        confirmed_round NULLS FIRST, verdict NULLS FIRST, system_qty NULLS FIRST,
                        real_qty NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST)
)
SELECT plan_id, location, product_id, round_no, worker_id, start_ts, verdict, real_qty,
       prev_worker_id, prev_verdict, prev_real_qty,
       real_qty - prev_real_qty AS qty_change,
       worker_id = prev_worker_id AS same_worker,
       CAST(date_diff('minute', prev_end, start_ts) AS BIGINT) AS wait_minutes
FROM o WHERE pos > 1
