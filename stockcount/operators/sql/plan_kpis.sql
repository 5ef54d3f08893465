WITH g AS (
  SELECT plan_id, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
    CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
    CAST(sum(qty_diff) AS BIGINT) AS net_diff, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff,
    CAST(sum(task_minutes) AS BIGINT) AS task_minutes, CAST(sum(repeat_minutes) AS BIGINT) AS repeat_minutes,
    count(*) FILTER (WHERE confirmed_round = 1) / nullif(count(confirmed_round), 0) AS first_round_share,
    min(first_start_ts) AS first_start
  FROM tasks GROUP BY plan_id
), e AS (SELECT plan_id, max(end_ts) AS last_end FROM counts WHERE stage = 'CC' GROUP BY plan_id)
SELECT g.*, e.last_end FROM g LEFT JOIN e USING (plan_id)
