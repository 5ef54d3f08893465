SELECT category,
  CASE WHEN qty_diff > 0 THEN 'over' WHEN qty_diff < 0 THEN 'short' WHEN qty_diff = 0 THEN 'match' END AS direction,
  count(*) AS tasks, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff, max(abs(qty_diff)) AS max_abs_diff
FROM tasks GROUP BY ALL
