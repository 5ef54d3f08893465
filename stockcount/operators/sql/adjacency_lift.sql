WITH ends AS (
  SELECT a_plan_id AS plan_id, a_location AS location, a_product_id AS product_id FROM pairs WHERE relation = 'same_sku'
  UNION SELECT b_plan_id, b_location, b_product_id FROM pairs WHERE relation = 'same_sku'
), t AS (
  SELECT tasks.*, e.plan_id IS NOT NULL AS has_same_sku_neighbour
  FROM tasks LEFT JOIN ends e USING (plan_id, location, product_id)
), g AS (
  SELECT has_same_sku_neighbour, count(*) AS n, count(*) FILTER (WHERE is_error) AS errors, count(is_error) AS m,
    CASE WHEN count(is_error) > 0 THEN count(*) FILTER (WHERE is_error) / count(is_error) END AS error_rate,
    CAST(sum(qty_diff) AS BIGINT) AS net_diff, CAST(sum(abs(qty_diff)) AS BIGINT) AS abs_diff
  FROM t GROUP BY ALL
), o AS (SELECT sum(errors) / nullif(sum(m), 0) AS rate FROM g)
SELECT has_same_sku_neighbour, n, errors, error_rate, net_diff, abs_diff,
  CASE WHEN o.rate <> 0 THEN error_rate / o.rate END AS lift
FROM g, o
