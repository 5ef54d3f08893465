SELECT m.location, m.product_id, count(*) AS plans, max(w.near) AS most_in_week,
  count(*) FILTER (WHERE t.is_error) AS errors, CAST(sum(t.qty_diff) AS BIGINT) AS net_diff,
  count(*) FILTER (WHERE m.sbc_verdict IS NOT NULL AND t.verdict IS NOT NULL) AS judged,
  count(*) FILTER (WHERE m.sbc_verdict <> t.verdict) AS overturned,
  CASE WHEN count(*) FILTER (WHERE m.sbc_verdict IS NOT NULL AND t.verdict IS NOT NULL) > 0
    THEN count(*) FILTER (WHERE m.sbc_verdict <> t.verdict)
       / count(*) FILTER (WHERE m.sbc_verdict IS NOT NULL AND t.verdict IS NOT NULL) END AS overturn_rate
FROM ({sbc_cc_match}) m
JOIN tasks t USING (plan_id, location, product_id)
JOIN (SELECT a.plan_id, a.location, a.product_id, count(b.plan_id) AS near
      FROM tasks a LEFT JOIN tasks b ON a.location = b.location AND a.product_id = b.product_id
        AND b.first_start_ts BETWEEN a.first_start_ts AND a.first_start_ts + INTERVAL 168 HOUR
      GROUP BY ALL) w USING (plan_id, location, product_id)
GROUP BY m.location, m.product_id HAVING max(w.near) >= 2
