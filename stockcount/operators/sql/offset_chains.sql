WITH RECURSIVE ends AS (
  SELECT DISTINCT work_date, product_id, from_plan_id AS plan_id, from_location AS location FROM offsets
  UNION SELECT DISTINCT work_date, product_id, to_plan_id, to_location FROM offsets
), nodes AS (
  SELECT t.plan_id, t.location, t.product_id, t.work_date, t.site, t.zone, t.bay, t.qty_diff,
         t.plan_id || chr(1) || t.location || chr(1) || t.product_id AS id
  FROM atasks t JOIN ends e USING (work_date, product_id, plan_id, location)
), und AS (
  SELECT from_plan_id || chr(1) || from_location || chr(1) || product_id AS x,
         to_plan_id || chr(1) || to_location || chr(1) || product_id AS y FROM offsets
  UNION SELECT to_plan_id || chr(1) || to_location || chr(1) || product_id,
         from_plan_id || chr(1) || from_location || chr(1) || product_id FROM offsets
), reach(id, other) AS (
  SELECT id, id FROM nodes
  UNION SELECT r.id, u.y FROM reach r JOIN und u ON r.other = u.x
), comp AS (SELECT id, min(other) AS cid FROM reach GROUP BY id)
SELECT any_value(work_date) AS work_date, any_value(site) AS site, any_value(zone) AS zone,
  any_value(bay) AS bay, any_value(product_id) AS product_id,
  min(location) AS anchor_location,
  min(plan_id) FILTER (WHERE location = (SELECT min(n2.location) FROM nodes n2 JOIN comp c2 USING (id) WHERE c2.cid = c.cid)) AS anchor_plan_id,
  count(*) AS tasks, CAST(sum(qty_diff) AS BIGINT) AS net_diff,
  CAST(coalesce(sum(qty_diff) FILTER (WHERE qty_diff > 0), 0) AS BIGINT) AS over_units,
  CAST(coalesce(-sum(qty_diff) FILTER (WHERE qty_diff < 0), 0) AS BIGINT) AS short_units,
  sum(qty_diff) = 0 AS balanced
FROM nodes JOIN comp c USING (id) GROUP BY c.cid
