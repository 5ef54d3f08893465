WITH l AS ({time_loss})
SELECT work_date,
  CASE WHEN base_minutes > 0 THEN rework_minutes * base_counts / base_minutes END AS lost_counts,
  CASE WHEN base_minutes > 0 THEN 60 * base_counts / base_minutes END AS base_per_hour,
  CASE WHEN base_minutes + rework_minutes > 0 THEN 60 * base_counts / (base_minutes + rework_minutes) END AS effective_per_hour
FROM l
