SELECT c.stage, c.location, c.product_id, c.worker_id, c.start_ts,
       regexp_replace(w.name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS worker_name
FROM counts c LEFT JOIN workers w ON c.worker_id = w.worker_id
