WITH g AS (
  SELECT category, product_id, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors,
    CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
    CAST(sum(qty_diff) AS BIGINT) AS net_diff, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff
  FROM tasks GROUP BY category, product_id
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY errors DESC, abs_diff DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, n, errors, error_rate, net_diff, abs_diff
FROM g QUALIFY rank <= 3
