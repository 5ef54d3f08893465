SELECT category,
  count(*) FILTER (WHERE zone = '2F1' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '2F1'), 0) AS "2F1",
  count(*) FILTER (WHERE zone = '2F2' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '2F2'), 0) AS "2F2",
  count(*) FILTER (WHERE zone = '3K' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '3K'), 0) AS "3K",
  count(*) FILTER (WHERE zone = '3K1' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '3K1'), 0) AS "3K1",
  count(*) FILTER (WHERE zone = '4P' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '4P'), 0) AS "4P",
  count(*) FILTER (WHERE zone = '4P1' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '4P1'), 0) AS "4P1",
  count(*) FILTER (WHERE zone = '5R' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '5R'), 0) AS "5R",
  count(*) FILTER (WHERE zone = '5R1' AND is_error) / nullif(count(is_error) FILTER (WHERE zone = '5R1'), 0) AS "5R1"
FROM atasks WHERE zone IN ('2F1', '2F2', '3K', '3K1', '4P', '4P1', '5R', '5R1')
GROUP BY category
