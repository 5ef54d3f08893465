-- Error measures by whole weeks since the worker's first work date in the stage.
SELECT stage,
       CAST(date_diff('day', first_day, work_date) // 7 AS INTEGER) AS week,
       count(DISTINCT worker_id) AS workers,
       count(*) AS n,
       count(*) FILTER (WHERE is_error) AS errors,
       CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
       CAST(sum(qty_diff) AS BIGINT) AS net_diff,
       CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff
FROM (SELECT *, min(work_date) OVER (PARTITION BY stage, worker_id) AS first_day
      FROM acounts WHERE work_date IS NOT NULL)
GROUP BY stage, week
