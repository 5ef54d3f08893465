SELECT work_date, count(*) FILTER (WHERE stage = 'SBC') AS base_counts,
  CAST(coalesce(sum(minutes) FILTER (WHERE stage = 'SBC'), 0) AS BIGINT) AS base_minutes,
  count(*) FILTER (WHERE stage = 'CC') AS rework_counts,
  CAST(coalesce(sum(minutes) FILTER (WHERE stage = 'CC'), 0) AS BIGINT) AS rework_minutes,
  CASE WHEN coalesce(sum(minutes) FILTER (WHERE stage = 'SBC'), 0) + coalesce(sum(minutes) FILTER (WHERE stage = 'CC'), 0) > 0
    THEN coalesce(sum(minutes) FILTER (WHERE stage = 'CC'), 0)
       / (coalesce(sum(minutes) FILTER (WHERE stage = 'SBC'), 0) + coalesce(sum(minutes) FILTER (WHERE stage = 'CC'), 0)) END AS rework_share
FROM acounts GROUP BY work_date
