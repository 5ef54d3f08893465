SELECT level, slot,
  CASE grouping(level, slot) WHEN 0 THEN 'level_slot' WHEN 1 THEN 'level' WHEN 2 THEN 'slot' ELSE 'all' END AS grain,
  count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
  CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
  CAST(sum(qty_diff) AS BIGINT) AS net_diff, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff
FROM atasks GROUP BY CUBE (level, slot)
