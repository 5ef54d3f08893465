SELECT stage, worker_id, count(*) AS n, count(DISTINCT location) AS locations,
       CAST(sum(real_qty) AS BIGINT) AS units, CAST(sum(minutes) AS BIGINT) AS minutes,
       CASE WHEN sum(minutes) > 0 THEN 60 * count(minutes) / sum(minutes) END AS counts_per_hour,
       CASE WHEN sum(minutes) FILTER (WHERE real_qty IS NOT NULL) > 0
            THEN 60 * sum(real_qty) FILTER (WHERE minutes IS NOT NULL)
                 / sum(minutes) FILTER (WHERE real_qty IS NOT NULL) END AS units_per_hour
FROM acounts GROUP BY stage, worker_id
