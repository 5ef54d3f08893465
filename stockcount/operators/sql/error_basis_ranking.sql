WITH t AS (SELECT *, is_error AS v, qty_diff <> 0 AS q FROM atasks),
u AS (SELECT 'zone' AS dimension, zone AS member, v, q FROM t UNION ALL SELECT 'level', CAST(level AS VARCHAR), v, q FROM t
      UNION ALL SELECT 'category', category, v, q FROM t UNION ALL SELECT 'product', product_id, v, q FROM t),
g AS (SELECT dimension, member, count(v) AS vm, count(*) FILTER (WHERE v) AS ve, count(q) AS qm, count(*) FILTER (WHERE q) AS qe,
        count(*) FILTER (WHERE v <> q) AS conflicting FROM u WHERE member IS NOT NULL GROUP BY ALL),
o AS (SELECT count(v) AS vn, count(*) FILTER (WHERE v) AS va, count(q) AS qn, count(*) FILTER (WHERE q) AS qa FROM t)
SELECT dimension, member, ve AS verdict_errors, ve - vm * va / vn AS verdict_excess,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY ve * vn - vm * va DESC, member) AS INTEGER) AS verdict_rank,
  qe AS quantity_errors, qe - qm * qa / qn AS quantity_excess,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY qe * qn - qm * qa DESC, member) AS INTEGER) AS quantity_rank, conflicting
FROM g, o
