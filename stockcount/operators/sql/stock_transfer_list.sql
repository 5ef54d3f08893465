WITH s AS (
  SELECT regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 1) AS site, product_id, location,
    correction > 0 AS surplus, abs(correction) AS units
  FROM ({stock_record_corrections})
  WHERE correction <> 0 AND regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
), r AS (
  SELECT *, sum(units) OVER (PARTITION BY site, product_id, surplus ORDER BY location) AS last_unit FROM s
)
SELECT a.site, a.product_id, a.location AS from_location, b.location AS to_location,
  CAST(least(a.last_unit, b.last_unit) - greatest(a.last_unit - a.units, b.last_unit - b.units) AS BIGINT) AS units
FROM r a JOIN r b ON a.site = b.site AND a.product_id = b.product_id AND a.surplus AND NOT b.surplus
  AND a.last_unit > b.last_unit - b.units AND b.last_unit > a.last_unit - a.units
