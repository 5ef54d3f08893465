-- Connected components of error tasks over adjacent pairs, by repeated
-- minimum-label propagation (a recursive CTE).
WITH RECURSIVE nodes AS (
  SELECT plan_id, location, product_id, plan_id || chr(1) || location || chr(1) || product_id AS id,
         location || chr(1) || product_id || chr(1) || plan_id AS ord
  FROM atasks WHERE is_error AND site IS NOT NULL AND work_date IS NOT NULL
), edges AS (
  SELECT a_plan_id || chr(1) || a_location || chr(1) || a_product_id AS x,
         b_plan_id || chr(1) || b_location || chr(1) || b_product_id AS y
  FROM pairs WHERE a_is_error AND b_is_error
), und AS (SELECT x, y FROM edges UNION SELECT y, x FROM edges),
reach(id, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.id, u.y FROM reach r JOIN und u ON r.other = u.x
), comp AS (
  SELECT r.id, min(n.ord) AS anchor, count(*) AS size
  FROM reach r JOIN nodes n ON n.id = r.other GROUP BY r.id
)
SELECT n.plan_id, n.location, n.product_id, c.size AS cluster_size,
  split_part(c.anchor, chr(1), 1) AS anchor_location, split_part(c.anchor, chr(1), 2) AS anchor_product_id,
  split_part(c.anchor, chr(1), 3) AS anchor_plan_id
FROM nodes n JOIN comp c USING (id)
