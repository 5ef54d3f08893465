WITH m AS (
  SELECT site, end_ts AS opened_at,
    (SELECT min(first_start_ts) FROM tasks t
     WHERE t.location = a.location AND t.product_id = a.product_id AND t.first_start_ts >= a.end_ts) AS served_at
  FROM acounts a WHERE stage = 'SBC' AND verdict = 'mismatch' AND end_ts IS NOT NULL
), h AS (
  SELECT site, unnest(generate_series(date_trunc('hour', min(opened_at)),
    date_trunc('hour', greatest(max(opened_at), max(served_at))), INTERVAL 1 HOUR)) AS hour_start
  FROM m GROUP BY site
)
SELECT h.site, hour_start,
  count(*) FILTER (WHERE opened_at >= hour_start AND opened_at < hour_start + INTERVAL 1 HOUR) AS opened,
  count(*) FILTER (WHERE served_at >= hour_start AND served_at < hour_start + INTERVAL 1 HOUR) AS served,
  count(*) FILTER (WHERE opened_at < hour_start + INTERVAL 1 HOUR
    AND (served_at IS NULL OR served_at >= hour_start + INTERVAL 1 HOUR)) AS waiting,
  count(*) FILTER (WHERE opened_at + INTERVAL 24 HOUR <= hour_start + INTERVAL 1 HOUR
    AND (served_at IS NULL OR served_at >= hour_start + INTERVAL 1 HOUR)) AS overdue
FROM h JOIN m ON h.site IS NOT DISTINCT FROM m.site GROUP BY ALL
