WITH c AS (
  SELECT file_name, landed_at, line_no, COUNT(*) AS n FROM customer_lines GROUP BY ALL
), o AS (
  SELECT file_name, landed_at, file_row, COUNT(*) AS n FROM order_rows GROUP BY ALL
)
SELECT 'customer' AS entity, file_name, landed_at, COUNT(*) AS records,
       suffix(file_name, '.csv') AS selected, arg_min(n, line_no) AS copies
FROM c GROUP BY file_name, landed_at
UNION ALL
SELECT 'product', file_name, landed_at, CAST(NULL AS BIGINT), suffix(file_name, '.json'), COUNT(*)
FROM product_files GROUP BY file_name, landed_at
UNION ALL
SELECT 'order', file_name, landed_at, COUNT(*), suffix(file_name, '.parquet'), arg_min(n, file_row)
FROM o GROUP BY file_name, landed_at
