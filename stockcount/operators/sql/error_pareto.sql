WITH g AS (SELECT product_id, count(*) FILTER (WHERE is_error) AS errors FROM tasks GROUP BY product_id),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY errors DESC, product_id) AS INTEGER) AS rank, product_id, errors,
    CAST(sum(errors) OVER (ORDER BY errors DESC, product_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_errors,
    sum(errors) OVER () AS total
  FROM g
)
SELECT rank, product_id, errors, cum_errors,
  CASE WHEN total > 0 THEN cum_errors / total END AS cum_share,
  CASE WHEN total > 0 THEN CASE WHEN (cum_errors - errors) / total < 0.80 THEN 'A'
                                WHEN (cum_errors - errors) / total < 0.95 THEN 'B' ELSE 'C' END END AS abc_class
FROM r
