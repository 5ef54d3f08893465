WITH w AS (
  SELECT stage, worker_id, count(minutes) AS t, sum(minutes) AS mins,
         count(*) FILTER (WHERE is_error) AS e, count(is_error) AS m
  FROM acounts GROUP BY stage, worker_id
), p AS (
  SELECT *, sum(t) OVER s AS tt, sum(mins) OVER s AS tm, sum(e) OVER s AS te, sum(m) OVER s AS tn
  FROM w WINDOW s AS (PARTITION BY stage)
)
SELECT stage, worker_id,
  CASE WHEN mins > 0 THEN 60 * t / mins END AS counts_per_hour,
  CASE WHEN m > 0 THEN e / m END AS error_rate,
  CASE WHEN NOT coalesce(mins > 0 AND m > 0 AND tm > 0 AND tn > 0, FALSE) THEN 'unclassified'
       WHEN CAST(t AS HUGEINT) * tm >= CAST(tt AS HUGEINT) * mins THEN
            CASE WHEN CAST(e AS HUGEINT) * tn <= CAST(te AS HUGEINT) * m THEN 'fast_accurate' ELSE 'fast_error_prone' END
       ELSE CASE WHEN CAST(e AS HUGEINT) * tn <= CAST(te AS HUGEINT) * m THEN 'slow_accurate' ELSE 'slow_error_prone' END
  END AS worker_type
FROM p
