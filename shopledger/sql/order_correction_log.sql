-- uses: current_orders
WITH raw AS (
  SELECT * FROM order_rows WHERE suffix(file_name, '.parquet') AND transaction_id IS NOT NULL
), per AS (
  SELECT transaction_id,
         COUNT(DISTINCT (customer_id, payment_method, product_id, quantity, store_type, total_amount,
                         transaction_date, transaction_id)) AS versions,
         MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
         arg_min_null(total_amount, (landed_at, file_name, file_row)) AS first_amount,
         arg_max_null(total_amount, (landed_at, file_name, file_row)) AS last_amount
  FROM raw GROUP BY transaction_id
)
SELECT per.transaction_id, versions, first_landed_at, last_landed_at, first_amount, last_amount,
       f.total_amount AS current_amount
FROM per LEFT JOIN f ON per.transaction_id = f.transaction_id
WHERE versions >= 2
