WITH p AS (SELECT site, zone, count(DISTINCT location) AS locations FROM acounts WHERE site IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT site, zone, location, work_date AS day FROM acounts
      WHERE stage = 'SBC' AND site IS NOT NULL AND work_date IS NOT NULL),
d AS (SELECT DISTINCT site, day AS work_date FROM s),
g AS (SELECT p.site, p.zone, d.work_date, p.locations,
        count(DISTINCT s.location) FILTER (WHERE s.day = d.work_date) AS counted_today,
        count(DISTINCT s.location) FILTER (WHERE date_diff('day', s.day, d.work_date) < 7) AS counted_week,
        count(DISTINCT s.location) AS ever
      FROM p JOIN d USING (site) LEFT JOIN s ON s.site = p.site AND s.zone = p.zone AND s.day <= d.work_date GROUP BY ALL)
SELECT site, zone, work_date, locations, counted_today, counted_week, locations - ever AS never_counted,
  counted_week / locations AS coverage FROM g
