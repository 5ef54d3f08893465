-- The last first count of each product at each location on each day.
SELECT * FROM acounts WHERE stage = 'SBC' AND work_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY work_date, location, product_id ORDER BY start_ts DESC, end_ts DESC NULLS LAST,
  worker_id DESC, real_qty DESC NULLS LAST, system_qty DESC, verdict DESC NULLS LAST, category DESC NULLS LAST) = 1
