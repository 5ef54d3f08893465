-- One row per recount task (plan, location, product): the last row in
-- (round_no, start_ts, end_ts, worker_id) order, nulls first, with the round
-- count, first start and minutes spent in all rounds and in rounds >= 2.
WITH ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY plan_id, location, product_id
      ORDER BY round_no DESC NULLS LAST, start_ts DESC NULLS LAST, end_ts DESC NULLS LAST,
               worker_id DESC NULLS LAST, confirmed_round DESC NULLS LAST, verdict DESC NULLS LAST,
               system_qty DESC NULLS LAST, real_qty DESC NULLS LAST,
               product_name DESC NULLS LAST, category DESC NULLS LAST) AS pos_from_end,
    count(*) OVER w AS rounds,
    min(start_ts) OVER w AS first_start_ts,
    CAST(sum(minutes) OVER w AS BIGINT) AS task_minutes,
    CASE WHEN count(*) FILTER (WHERE round_no >= 2) OVER w = 0 THEN 0
         ELSE CAST(sum(minutes) FILTER (WHERE round_no >= 2) OVER w AS BIGINT) END AS repeat_minutes
  FROM acounts WHERE stage = 'CC'
  WINDOW w AS (PARTITION BY plan_id, location, product_id)
)
SELECT plan_id, location, product_id, worker_id, round_no, confirmed_round, verdict,
       system_qty, real_qty, qty_diff, is_error, start_ts, end_ts, product_name, category,
       CAST(rounds AS BIGINT) AS rounds, first_start_ts, task_minutes, CAST(repeat_minutes AS BIGINT) AS repeat_minutes
FROM ordered WHERE pos_from_end = 1
