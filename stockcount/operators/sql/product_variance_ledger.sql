WITH d AS (
  SELECT product_id, work_date, count(*) AS tasks, CAST(coalesce(sum(qty_diff), 0) AS BIGINT) AS net_diff
  FROM atasks WHERE work_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(net_diff) OVER (PARTITION BY product_id ORDER BY work_date) AS BIGINT) AS cum_net_diff FROM d
