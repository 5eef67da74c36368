WITH landed AS (
  SELECT DISTINCT ON (file_name, landed_at, file_row)
         CASE WHEN contains(file_name, '_') THEN regexp_extract(file_name, '_([^_]*)\.parquet$', 1) END AS source,
         CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month,
         date_diff('day', transaction_date, CAST(landed_at AS DATE)) AS days
  FROM order_rows
  WHERE suffix(file_name, '.parquet') AND transaction_date IS NOT NULL
)
SELECT source, sales_month, COUNT(*) AS landed_rows,
       quantile_disc(days, 0.5) AS p50_days, quantile_disc(days, 0.9) AS p90_days, quantile_disc(days, 0.99) AS p99_days,
       MAX(days) AS max_days
FROM landed GROUP BY source, sales_month
