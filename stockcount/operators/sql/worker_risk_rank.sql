WITH w AS (
  SELECT stage, worker_id, count(is_error) AS m, count(*) FILTER (WHERE is_error) AS errors
  FROM acounts GROUP BY stage, worker_id
), p AS (
  SELECT *, sum(errors) OVER s AS te, sum(m) OVER s AS tn FROM w WINDOW s AS (PARTITION BY stage)
)
SELECT stage, worker_id, m, errors,
  CASE WHEN tn <> 0 THEN errors - m * te / tn END AS excess_errors,
  CAST(row_number() OVER (PARTITION BY stage ORDER BY CAST(errors AS HUGEINT) * tn - CAST(m AS HUGEINT) * te DESC,
                          worker_id) AS INTEGER) AS rank
FROM p WHERE m >= 1
