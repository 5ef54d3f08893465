-- Sessions split where a start is more than 30 minutes after the latest
-- finish of the earlier counts.
WITH c AS (
  SELECT worker_id, start_ts, CASE WHEN end_ts >= start_ts THEN end_ts ELSE start_ts END AS finish, is_error
  FROM acounts WHERE start_ts IS NOT NULL
), f AS (
  SELECT *, max(finish) OVER (PARTITION BY worker_id ORDER BY start_ts
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_finish
  FROM c
), b AS (
  SELECT *, max(CASE WHEN prev_finish IS NULL OR start_ts > prev_finish + INTERVAL 30 MINUTE THEN start_ts END)
            OVER (PARTITION BY worker_id ORDER BY start_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM f
)
SELECT worker_id, session_start, max(finish) AS session_end, count(*) AS counts,
       count(*) FILTER (WHERE is_error) AS errors
FROM b GROUP BY worker_id, session_start
