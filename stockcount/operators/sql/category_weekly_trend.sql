WITH g AS (
  SELECT category, CAST(date_trunc('week', work_date) AS DATE) AS week_start, count(*) AS n,
    count(*) FILTER (WHERE is_error) AS errors,
    CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate
  FROM acounts WHERE stage = 'SBC' AND work_date IS NOT NULL GROUP BY ALL
)
SELECT g.category, g.week_start, g.n, g.errors, g.error_rate, p.error_rate AS prev_error_rate,
       g.error_rate - p.error_rate AS change
FROM g LEFT JOIN g p ON g.category IS NOT DISTINCT FROM p.category AND p.week_start = g.week_start - INTERVAL 7 DAY
