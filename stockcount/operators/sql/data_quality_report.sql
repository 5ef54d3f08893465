WITH rv AS (
  SELECT stage, CAST(start_ts AS DATE) AS work_date, rule, count(*) AS violations
  FROM ({audit_rows}) GROUP BY ALL
), rt AS (
  SELECT stage, CAST(start_ts AS DATE) AS work_date, count(*) AS total FROM counts GROUP BY ALL
), td AS (
  SELECT plan_id, location, product_id, CAST(first_start_ts AS DATE) AS work_date FROM tasks
), tv AS (
  SELECT 'CC' AS stage, td.work_date, a.rule, count(*) AS violations
  FROM ({audit_tasks}) a JOIN td USING (plan_id, location, product_id) GROUP BY ALL
), tt AS (SELECT work_date, count(*) AS total FROM td GROUP BY ALL)
SELECT rv.stage, rv.work_date, rv.rule, rv.violations, rv.violations / rt.total AS share
FROM rv LEFT JOIN rt ON rv.stage = rt.stage AND rv.work_date IS NOT DISTINCT FROM rt.work_date
UNION ALL
SELECT tv.stage, tv.work_date, tv.rule, tv.violations, tv.violations / tt.total
FROM tv LEFT JOIN tt ON tv.work_date IS NOT DISTINCT FROM tt.work_date
