-- The fitted rate at one place is the highest, over all starts up to it, of the lowest mean from there to any end after it.
WITH d AS (SELECT DISTINCT location, product_id, work_date FROM acounts WHERE work_date IS NOT NULL),
l AS (SELECT *, lag(work_date) OVER (PARTITION BY location, product_id ORDER BY work_date) AS earlier FROM d),
g AS (SELECT c.category, CAST(date_diff('day', l.earlier, c.work_date) AS INTEGER) AS days, count(*) AS counts,
        count(*) FILTER (WHERE c.is_error) AS errors
      FROM acounts c JOIN l USING (location, product_id, work_date)
      WHERE c.stage = 'SBC' AND c.is_error IS NOT NULL AND l.earlier IS NOT NULL GROUP BY ALL),
s AS (SELECT a.category, a.days AS low, b.days AS high, sum(m.errors) / sum(m.counts) AS rate
      FROM g a JOIN g b ON a.category IS NOT DISTINCT FROM b.category AND a.days <= b.days
      JOIN g m ON m.category IS NOT DISTINCT FROM a.category AND m.days BETWEEN a.days AND b.days GROUP BY ALL),
f AS (SELECT g.category, g.days, s.low, min(s.rate) AS rate
      FROM g JOIN s ON g.category IS NOT DISTINCT FROM s.category AND g.days BETWEEN s.low AND s.high GROUP BY ALL)
SELECT g.category, g.days, g.counts, g.errors, g.errors / g.counts AS error_rate, max(f.rate) AS fitted_rate
FROM g JOIN f ON g.category IS NOT DISTINCT FROM f.category AND g.days = f.days GROUP BY ALL
