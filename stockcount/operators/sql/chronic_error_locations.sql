SELECT location, product_id, count(*) AS counts, count(*) FILTER (WHERE is_error) AS errors,
  count(DISTINCT work_date) FILTER (WHERE is_error) AS error_days,
  min(work_date) FILTER (WHERE is_error) AS first_error_date,
  max(work_date) FILTER (WHERE is_error) AS last_error_date
FROM acounts GROUP BY location, product_id
HAVING count(DISTINCT work_date) FILTER (WHERE is_error) >= 3
