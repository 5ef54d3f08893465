SELECT location, any_value(site) AS site, any_value(zone) AS zone, any_value(bay) AS bay,
  any_value(level) AS level, any_value(slot) AS slot, count(*) AS counts,
  count(*) FILTER (WHERE stage = 'SBC') AS sbc_counts_n, count(*) FILTER (WHERE stage = 'CC') AS cc_counts_n,
  count(DISTINCT product_id) AS products, min(start_ts) AS first_seen, max(start_ts) AS last_seen
FROM acounts GROUP BY location
