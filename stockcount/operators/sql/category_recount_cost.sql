-- Recount minutes per category: totals, rework share, per task and per unit of discrepancy.
SELECT category,
       count(*) AS tasks,
       count(*) FILTER (WHERE is_error) AS errors,
       CAST(sum(task_minutes) AS BIGINT) AS task_minutes,
       CAST(sum(repeat_minutes) AS BIGINT) AS repeat_minutes,
       CASE WHEN sum(task_minutes) <> 0 THEN sum(repeat_minutes) / sum(task_minutes) END AS repeat_share,
       CASE WHEN count(task_minutes) > 0 THEN sum(task_minutes) / count(task_minutes) END AS minutes_per_task,
       CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff,
       CASE WHEN sum(abs(qty_diff)) <> 0 THEN sum(task_minutes) / sum(abs(qty_diff)) END AS minutes_per_unit
FROM tasks
GROUP BY category
