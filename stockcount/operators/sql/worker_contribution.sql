WITH w AS (
  SELECT stage, worker_id, count(*) AS n, sum(real_qty) AS units, sum(minutes) AS minutes,
         count(*) FILTER (WHERE is_error) AS errors
  FROM acounts GROUP BY stage, worker_id
)
SELECT stage, worker_id, n,
  n / nullif(sum(n) OVER (PARTITION BY stage), 0) AS count_share,
  units / nullif(sum(units) OVER (PARTITION BY stage), 0) AS unit_share,
  minutes / nullif(sum(minutes) OVER (PARTITION BY stage), 0) AS minute_share,
  errors / nullif(sum(errors) OVER (PARTITION BY stage), 0) AS error_share
FROM w
