-- Task-level rule breaks: round gaps, status conflicts, changed system
-- quantities and the same worker on consecutive rounds.
WITH o AS (
  SELECT plan_id, location, product_id, round_no, confirmed_round, system_qty,
    row_number() OVER w AS pos,
    worker_id = lag(worker_id) OVER w AS same_as_prev
  FROM acounts WHERE stage = 'CC'
  WINDOW w AS (PARTITION BY plan_id, location, product_id
               ORDER BY round_no NULLS FIRST, start_ts NULLS FIRST, end_ts NULLS FIRST, worker_id NULLS FIRST,
                        confirmed_round NULLS FIRST, verdict NULLS FIRST, system_qty NULLS FIRST,
                        real_qty NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST)
), t AS (
  SELECT plan_id, location, product_id,
    bool_or(round_no IS DISTINCT FROM pos) AS gap,
    count(*) > count(confirmed_round) OR min(confirmed_round) <> max(confirmed_round)
      OR max(confirmed_round) IS DISTINCT FROM max(round_no) AS conflict,
    count(DISTINCT system_qty) > 1 AS changed,
    bool_or(coalesce(same_as_prev, FALSE)) AS self_recount
  FROM o GROUP BY ALL
)
SELECT plan_id, location, product_id, 'round_gap' AS rule FROM t WHERE gap
UNION ALL SELECT plan_id, location, product_id, 'status_conflict' FROM t WHERE conflict
UNION ALL SELECT plan_id, location, product_id, 'system_qty_changed' FROM t WHERE changed
UNION ALL SELECT plan_id, location, product_id, 'self_recount' FROM t WHERE self_recount
