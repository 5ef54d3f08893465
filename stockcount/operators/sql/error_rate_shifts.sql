WITH c AS (SELECT * FROM acounts WHERE stage = 'SBC' AND is_error IS NOT NULL AND work_date IS NOT NULL),
m AS (SELECT 'worker' AS dimension, worker_id AS member, work_date, is_error FROM c
      UNION ALL SELECT 'zone', site || '-' || zone, work_date, is_error FROM c WHERE site IS NOT NULL
      UNION ALL SELECT 'product', product_id, work_date, is_error FROM c),
t AS (SELECT dimension, member, count(*) AS counts, count(*) FILTER (WHERE is_error) AS errors FROM m GROUP BY ALL),
d AS (SELECT DISTINCT dimension, member, work_date FROM m),
s AS (SELECT d.dimension, d.member, d.work_date AS shift_date, t.counts, t.errors, count(*) AS n,
        count(*) FILTER (WHERE m.is_error) AS e
      FROM d JOIN t USING (dimension, member)
      JOIN m ON m.dimension = d.dimension AND m.member = d.member AND m.work_date < d.work_date GROUP BY ALL)
SELECT dimension, member, counts, errors, shift_date, e / n AS rate_before, (errors - e) / (counts - n) AS rate_after,
  abs(e * counts - n * errors) / sqrt(CAST(counts AS DOUBLE) * errors * (counts - errors)) AS strength
FROM s WHERE errors > 0 AND errors < counts
QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY abs(e * counts - n * errors) DESC, shift_date) = 1
