WITH s AS (
  SELECT CASE WHEN regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
              THEN regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 2) END AS zone,
         wait_minutes
  FROM steps WHERE wait_minutes IS NOT NULL
)
SELECT zone, count(*) AS steps, CAST(sum(wait_minutes) AS BIGINT) AS total_wait,
  quantile_cont(wait_minutes, 0.5) AS median_wait, quantile_cont(wait_minutes, 0.9) AS p90_wait,
  max(wait_minutes) AS max_wait
FROM s GROUP BY zone
