SELECT product_id,
  arg_max(product_name, struct_pack(e := coalesce(end_ts, TIMESTAMP '0001-01-01'), s := coalesce(start_ts, TIMESTAMP '0001-01-01'), v := product_name)) FILTER (WHERE product_name IS NOT NULL) AS product_name,
  arg_max(category, struct_pack(e := coalesce(end_ts, TIMESTAMP '0001-01-01'), s := coalesce(start_ts, TIMESTAMP '0001-01-01'), v := category)) FILTER (WHERE category IS NOT NULL) AS category,
  count(DISTINCT (product_name, category)) FILTER (WHERE product_name IS NOT NULL AND category IS NOT NULL) AS variants,
  count(*) AS counts
FROM counts GROUP BY product_id
