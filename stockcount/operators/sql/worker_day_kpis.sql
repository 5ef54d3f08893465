SELECT stage, worker_id, work_date, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
  CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
  CAST(sum(minutes) AS BIGINT) AS minutes,
  CASE WHEN sum(minutes) > 0 THEN 60 * count(minutes) / sum(minutes) END AS counts_per_hour
FROM acounts GROUP BY stage, worker_id, work_date
