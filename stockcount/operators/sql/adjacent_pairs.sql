-- Tasks of the same day, site, zone and bay one slot or one level apart.
WITH t AS (SELECT * FROM atasks WHERE site IS NOT NULL AND work_date IS NOT NULL)
SELECT a.work_date, a.site, a.zone, a.bay,
  a.plan_id AS a_plan_id, a.location AS a_location, a.product_id AS a_product_id, a.level AS a_level,
  a.slot AS a_slot, a.qty_diff AS a_qty_diff, a.is_error AS a_is_error,
  b.plan_id AS b_plan_id, b.location AS b_location, b.product_id AS b_product_id, b.level AS b_level,
  b.slot AS b_slot, b.qty_diff AS b_qty_diff, b.is_error AS b_is_error,
  CASE WHEN a.level = b.level THEN 'slot' ELSE 'level' END AS axis,
  CASE WHEN a.product_id = b.product_id THEN 'same_sku'
       WHEN a.category IS NOT NULL AND a.category = b.category THEN 'same_category' ELSE 'other' END AS relation
FROM t a JOIN t b ON a.work_date = b.work_date AND a.site = b.site AND a.zone = b.zone AND a.bay = b.bay
 AND ((a.level = b.level AND b.slot = a.slot + 1) OR (a.slot = b.slot AND b.level = a.level + 1))
