SELECT work_date, base_counts, base_minutes, rework_counts, rework_minutes,
  CASE WHEN base_minutes + rework_minutes > 0 THEN rework_minutes / (base_minutes + rework_minutes) END AS rework_share,
  CASE WHEN base_minutes > 0 THEN rework_minutes * base_counts / base_minutes END AS lost_counts,
  CASE WHEN base_minutes > 0 THEN 60 * base_counts / base_minutes END AS base_per_hour,
  CASE WHEN base_minutes + rework_minutes > 0 THEN 60 * base_counts / (base_minutes + rework_minutes) END AS effective_per_hour
FROM (
  SELECT work_date, count(*) FILTER (WHERE NOT again) AS base_counts,
    CAST(coalesce(sum(minutes) FILTER (WHERE NOT again), 0) AS BIGINT) AS base_minutes,
    count(*) FILTER (WHERE again) AS rework_counts,
    CAST(coalesce(sum(minutes) FILTER (WHERE again), 0) AS BIGINT) AS rework_minutes
  FROM (SELECT *, coalesce(round_no >= 2, FALSE) AS again FROM acounts WHERE stage = 'CC') GROUP BY work_date)
