WITH s AS (
  SELECT *, row_number() OVER () AS rid FROM acounts WHERE stage = 'SBC' AND verdict = 'mismatch'
), d AS (
  SELECT s.rid, s.site, s.work_date, t.first_start_ts, t.is_error,
         row_number() OVER (PARTITION BY s.rid ORDER BY t.first_start_ts NULLS LAST, t.plan_id) AS pos
  FROM s LEFT JOIN tasks t ON t.location = s.location AND t.product_id = s.product_id
   AND t.first_start_ts BETWEEN s.end_ts AND s.end_ts + INTERVAL 24 HOUR
)
SELECT site, work_date, count(*) AS mismatches,
  count(*) FILTER (WHERE first_start_ts IS NOT NULL) AS verified,
  count(*) FILTER (WHERE first_start_ts IS NULL) AS unverified,
  count(*) FILTER (WHERE first_start_ts IS NOT NULL AND is_error) AS confirmed,
  count(*) FILTER (WHERE first_start_ts IS NOT NULL AND NOT is_error) AS overturned,
  count(*) FILTER (WHERE first_start_ts IS NOT NULL AND is_error IS NULL) AS undecided
FROM d WHERE pos = 1 GROUP BY site, work_date
