-- uses: parsed_customers, parsed_products, product_landings
WITH cust AS (
  SELECT l.file_name, l.landed_at,
         COUNT(pc.line_no) AS records_read,
         COUNT(pc.line_no) FILTER (WHERE pc.reason IS NULL) AS records_loaded,
         COUNT(pc.line_no) FILTER (WHERE pc.reason IS NOT NULL) AS records_rejected
  FROM (SELECT DISTINCT file_name, landed_at FROM customer_lines WHERE suffix(file_name, '.csv')) l
  LEFT JOIN pc ON pc.file_name = l.file_name AND pc.landed_at = l.landed_at
  GROUP BY l.file_name, l.landed_at
), prod AS (
  SELECT pl.file_name, pl.landed_at, pl.valid, pl.n_elements,
         COUNT(pp.record_no) FILTER (WHERE pp.reason IS NULL) AS loaded,
         COUNT(pp.record_no) FILTER (WHERE pp.reason IS NOT NULL) AS rejected
  FROM pl LEFT JOIN pp ON pp.file_name = pl.file_name AND pp.landed_at = pl.landed_at
  GROUP BY pl.file_name, pl.landed_at, pl.valid, pl.n_elements
)
SELECT 'customer' AS entity, file_name, landed_at, records_read, records_loaded, records_rejected,
       FALSE AS file_rejected
FROM cust
UNION ALL
SELECT 'product', file_name, landed_at, CAST(n_elements AS BIGINT), loaded,
       rejected + CASE WHEN valid THEN 0 ELSE 1 END, NOT valid
FROM prod
UNION ALL
SELECT 'order', file_name, landed_at, COUNT(DISTINCT file_row), COUNT(DISTINCT file_row), 0, FALSE
FROM order_rows WHERE suffix(file_name, '.parquet')
GROUP BY file_name, landed_at
