-- Overlapping or touching intervals of a worker merged into blocks.
WITH c AS (
  SELECT worker_id, start_ts, end_ts, minutes FROM acounts
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts
), f AS (
  SELECT *, max(end_ts) OVER (PARTITION BY worker_id ORDER BY start_ts
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_end
  FROM c
), b AS (
  SELECT *, max(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN start_ts END)
            OVER (PARTITION BY worker_id ORDER BY start_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_start
  FROM f
)
SELECT worker_id, block_start, max(end_ts) AS block_end, count(*) AS counts,
       CAST(date_diff('minute', block_start, max(end_ts)) AS BIGINT) AS block_minutes,
       CAST(sum(minutes) AS BIGINT) AS summed_minutes
FROM b GROUP BY worker_id, block_start
