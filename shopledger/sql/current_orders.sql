SELECT transaction_id, customer_id, product_id, quantity, store_type, total_amount, transaction_date,
       payment_method, landed_at, file_name AS source_file_name, file_row AS source_file_row_number,
       CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS cents
FROM order_rows
WHERE suffix(file_name, '.parquet') AND transaction_id IS NOT NULL AND total_amount > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY landed_at DESC, file_name DESC, file_row DESC) = 1
