WITH d AS (
  SELECT site, work_date, count(*) AS t, count(*) FILTER (WHERE is_error) AS e, count(is_error) AS m
  FROM atasks WHERE site IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL
)
SELECT a.site, a.work_date, CAST(sum(b.t) AS BIGINT) AS tasks, CAST(sum(b.e) AS BIGINT) AS errors,
  1 - sum(b.e) / nullif(sum(b.m), 0) AS record_accuracy
FROM d a JOIN d b ON a.site = b.site AND b.work_date BETWEEN a.work_date - INTERVAL 6 DAY AND a.work_date
GROUP BY a.site, a.work_date
