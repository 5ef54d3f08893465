-- Counts with shelf-code parts, quantity variance and duration.
SELECT *,
       CASE WHEN regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
            THEN regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 1) END AS site,
       CASE WHEN regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
            THEN regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 2) END AS zone,
       CASE WHEN regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
            THEN CAST(regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 3) AS INTEGER) END AS bay,
       CASE WHEN regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
            THEN CAST(regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 4) AS INTEGER) END AS level,
       CASE WHEN regexp_full_match(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$')
            THEN CAST(regexp_extract(location, '^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$', 5) AS INTEGER) END AS slot,
       real_qty - system_qty AS qty_diff,
       CASE WHEN real_qty - system_qty > 0 THEN 'over' WHEN real_qty - system_qty < 0 THEN 'short'
            WHEN real_qty - system_qty = 0 THEN 'match' END AS direction,
       CASE verdict WHEN 'mismatch' THEN TRUE WHEN 'ok' THEN FALSE END AS is_error,
       real_qty <> system_qty AS qty_mismatch,
       CAST(date_diff('minute', start_ts, end_ts) AS BIGINT) AS minutes,
       CAST(start_ts AS DATE) AS work_date,
       CAST(hour(start_ts) AS INTEGER) AS hour
FROM counts
