SELECT location, product_id, stage, start_ts AS counted_at, system_qty, real_qty,
  real_qty - system_qty AS correction, counts
FROM (
  SELECT *, count(*) OVER (PARTITION BY location, product_id) AS counts,
    row_number() OVER (PARTITION BY location, product_id ORDER BY start_ts DESC, stage,
      round_no DESC NULLS LAST, end_ts DESC NULLS LAST, real_qty DESC, system_qty DESC NULLS LAST) AS place
  FROM counts WHERE start_ts IS NOT NULL AND real_qty IS NOT NULL)
WHERE place = 1
