SELECT stage, hour, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
  CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
  CAST(sum(qty_diff) AS BIGINT) AS net_diff, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff,
  CAST(sum(minutes) AS BIGINT) AS minutes
FROM acounts GROUP BY stage, hour
