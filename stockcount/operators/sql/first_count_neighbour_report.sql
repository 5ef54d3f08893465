WITH s AS ({shelf_days}),
p AS (SELECT a.site, CASE WHEN a.level = b.level THEN 'slot' ELSE 'level' END AS axis,
        CASE WHEN a.product_id = b.product_id THEN 'same_sku' WHEN a.category = b.category THEN 'same_category' ELSE 'other' END AS relation,
        CAST(a.is_error AS INTEGER) + CAST(b.is_error AS INTEGER) AS wrong, a.qty_diff AS x, b.qty_diff AS y
      FROM s a JOIN s b USING (work_date, site, zone, bay)
      WHERE (a.level = b.level AND b.slot = a.slot + 1) OR (a.slot = b.slot AND b.level = a.level + 1)),
g AS (SELECT site, axis, relation, count(*) AS pairs, count(*) FILTER (WHERE wrong = 2) AS both_errors,
        count(*) FILTER (WHERE wrong = 1) AS one_error, count(*) FILTER (WHERE wrong = 0) AS no_error, count(wrong) AS j,
        count(*) FILTER (WHERE relation = 'same_sku' AND sign(x) * sign(y) = -1) AS offset_pairs,
        count(*) FILTER (WHERE relation = 'same_sku' AND sign(x) * sign(y) = -1 AND x + y = 0) AS exact_offsets
      FROM p GROUP BY ALL)
SELECT site, axis, relation, pairs, both_errors, one_error, no_error,
  CASE WHEN both_errors + one_error > 0 THEN (both_errors / j) / ((2 * both_errors + one_error) / (2 * j)) ** 2 END AS error_lift,
  offset_pairs, exact_offsets FROM g
