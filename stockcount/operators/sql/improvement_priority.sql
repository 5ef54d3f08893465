WITH u AS (
  SELECT 'zone' AS dimension, zone AS member, is_error, repeat_minutes FROM atasks WHERE zone IS NOT NULL
  UNION ALL SELECT 'level', CAST(level AS VARCHAR), is_error, repeat_minutes FROM atasks WHERE level IS NOT NULL
  UNION ALL SELECT 'category', category, is_error, repeat_minutes FROM atasks WHERE category IS NOT NULL
), g AS (
  SELECT dimension, member, count(is_error) AS m, count(*) FILTER (WHERE is_error) AS errors,
         CAST(sum(repeat_minutes) AS BIGINT) AS repeat_minutes
  FROM u GROUP BY ALL
), tot AS (SELECT count(*) FILTER (WHERE is_error) AS e, count(is_error) AS n FROM tasks)
SELECT CAST(row_number() OVER (ORDER BY CAST(errors AS HUGEINT) * tot.n - CAST(m AS HUGEINT) * tot.e DESC, dimension, member) AS INTEGER) AS rank,
  dimension, member, m, errors, CASE WHEN tot.n <> 0 THEN errors - m * tot.e / tot.n END AS excess_errors,
  repeat_minutes
FROM g, tot QUALIFY rank <= 10
