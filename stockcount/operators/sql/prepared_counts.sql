-- Both raw logs as one typed count table: repeated raw rows once, locations
-- trimmed, product ids padded to nine digits, verdicts and statuses decoded,
-- times parsed (anything malformed becomes NULL).
WITH sbc AS (SELECT DISTINCT * FROM sbc_counts),
     cc AS (SELECT DISTINCT * FROM cc_counts)
SELECT 'SBC' AS stage, CAST(NULL AS VARCHAR) AS plan_id,
       regexp_replace(location, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS location,
       CASE WHEN length(product_id) < 9 THEN lpad(product_id, 9, '0') ELSE product_id END AS product_id,
       product_name, category, worker_id,
       CASE WHEN regexp_full_match(start_worktime, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}')
            THEN try_strptime(start_worktime, '%Y-%m-%d %H:%M') END AS start_ts,
       CASE WHEN regexp_full_match(final_worktime, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}')
            THEN try_strptime(final_worktime, '%Y-%m-%d %H:%M') END AS end_ts,
       CAST(NULL AS INTEGER) AS round_no, CAST(NULL AS INTEGER) AS confirmed_round,
       CASE qty_result WHEN '정상' THEN 'ok' WHEN '불일치' THEN 'mismatch' END AS verdict,
       system_qty, real_qty, qty_diff AS recorded_diff
FROM sbc
UNION ALL
SELECT 'CC', plan_id,
       regexp_replace(location, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
       CASE WHEN length(product_id) < 9 THEN lpad(product_id, 9, '0') ELSE product_id END,
       product_name, category, worker_id,
       CASE WHEN regexp_full_match(first_worktime, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}')
            THEN try_strptime(first_worktime, '%Y-%m-%d %H:%M') END,
       CASE WHEN regexp_full_match(final_worktime, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}')
            THEN try_strptime(final_worktime, '%Y-%m-%d %H:%M') END,
       final_round,
       TRY_CAST(regexp_extract(work_status, '^(\d+)차확정$', 1) AS INTEGER),
       CASE cc_status WHEN '정상' THEN 'ok' WHEN '불일치' THEN 'mismatch' END,
       final_system_qty, final_real_qty, final_qty
FROM cc
