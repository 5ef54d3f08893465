WITH m AS ({sbc_cc_match}), j AS (
  SELECT sbc_worker_id AS worker_id, location, product_id, sbc_start_ts, sbc_end_ts,
    arg_min(struct_pack(s := sbc_qty_diff, t := task_qty_diff), struct_pack(f := first_start_ts, p := plan_id)) AS d
  FROM m WHERE sbc_end_ts IS NOT NULL GROUP BY ALL
)
SELECT worker_id, count(*) AS verified,
  count(*) FILTER (WHERE d.s IS NOT NULL AND d.t IS NOT NULL) AS compared,
  count(*) FILTER (WHERE d.s IS NOT NULL AND d.t IS NOT NULL AND d.s <> d.t) AS miscounts,
  CASE WHEN count(*) FILTER (WHERE d.s IS NOT NULL AND d.t IS NOT NULL) > 0 THEN
    count(*) FILTER (WHERE d.s IS NOT NULL AND d.t IS NOT NULL AND d.s <> d.t)
    / count(*) FILTER (WHERE d.s IS NOT NULL AND d.t IS NOT NULL) END AS miscount_rate
FROM j GROUP BY worker_id
