-- Row-level rule breaks, one row per count and rule.
WITH r AS (
  SELECT *,
    real_qty IS NOT NULL AND system_qty IS NOT NULL AS q
  FROM acounts
)
SELECT stage, location, product_id, worker_id, start_ts, round_no, 'diff_inconsistent' AS rule
FROM r WHERE q AND recorded_diff IS NOT NULL AND recorded_diff <> real_qty - system_qty
UNION ALL
SELECT stage, location, product_id, worker_id, start_ts, round_no, 'verdict_inconsistent'
FROM r WHERE q AND verdict IS NOT NULL AND ((verdict = 'mismatch') <> (real_qty <> system_qty))
UNION ALL
SELECT stage, location, product_id, worker_id, start_ts, round_no, 'non_positive_duration'
FROM r WHERE minutes <= 0
UNION ALL
SELECT stage, location, product_id, worker_id, start_ts, round_no, 'bad_location'
FROM r WHERE site IS NULL
UNION ALL
SELECT stage, location, product_id, worker_id, start_ts, round_no, 'missing_value'
FROM r WHERE product_name IS NULL OR category IS NULL OR real_qty IS NULL OR verdict IS NULL
   OR start_ts IS NULL OR end_ts IS NULL OR recorded_diff IS NULL
   OR (stage = 'CC' AND confirmed_round IS NULL)
