WITH g AS (
  SELECT site, zone, bay, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
    CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
    CAST(sum(qty_diff) AS BIGINT) AS net_diff, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff
  FROM atasks WHERE site IS NOT NULL GROUP BY site, zone, bay
)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, abs_diff DESC NULLS LAST, site, zone, bay) AS INTEGER) AS rank,
       site, zone, bay, n, errors, error_rate, net_diff, abs_diff
FROM g QUALIFY rank <= 10
