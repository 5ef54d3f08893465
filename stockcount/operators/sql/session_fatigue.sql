WITH s AS ({worker_sessions}),
c AS (SELECT a.worker_id, a.is_error, CASE WHEN a.minutes >= 0 THEN a.minutes END AS minutes,
        date_diff('minute', s.session_start, a.start_ts) // 60 AS hours_in
      FROM acounts a ASOF JOIN s ON a.worker_id = s.worker_id AND a.start_ts >= s.session_start
      WHERE a.stage = 'SBC' AND a.is_error IS NOT NULL),
w AS (SELECT worker_id, avg(CAST(is_error AS INTEGER)) AS rate, avg(minutes) AS mean FROM c GROUP BY ALL),
g AS (SELECT CAST(hours_in AS INTEGER) AS hours_in, count(*) AS counts, count(DISTINCT worker_id) AS workers,
        count(*) FILTER (WHERE is_error) AS errors, sum(rate) AS expected_errors,
        CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes,
        coalesce(sum(mean) FILTER (WHERE minutes IS NOT NULL), 0) AS expected_minutes
      FROM c JOIN w USING (worker_id) GROUP BY ALL)
SELECT hours_in, counts, workers, errors, expected_errors,
  CASE WHEN expected_errors > 0 THEN errors / expected_errors END AS error_ratio, minutes, expected_minutes,
  CASE WHEN expected_minutes > 0 THEN minutes / expected_minutes END AS time_ratio FROM g
