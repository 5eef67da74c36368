-- uses: current_orders
WITH kept AS (
  SELECT transaction_id, transaction_date, landed_at,
         CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS cents,
         lead(landed_at) OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name, file_row) AS next_landed
  FROM order_rows
  WHERE suffix(file_name, '.parquet') AND transaction_id IS NOT NULL AND total_amount > 0
), at_close AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, SUM(cents) AS c
  FROM kept
  WHERE transaction_date IS NOT NULL
    AND landed_at < CAST(CAST(date_trunc('month', transaction_date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)
    AND (next_landed IS NULL
         OR next_landed >= CAST(CAST(date_trunc('month', transaction_date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP))
  GROUP BY 1
), now AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, SUM(cents) AS c,
         COUNT(*) FILTER (WHERE landed_at >= CAST(CAST(date_trunc('month', transaction_date) AS DATE)
                                                  + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)) AS late
  FROM f WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT COALESCE(a.month, n.month) AS month,
       CAST(COALESCE(a.c, 0) AS DOUBLE) / 100 AS revenue_at_close,
       CAST(COALESCE(n.c, 0) AS DOUBLE) / 100 AS revenue_now,
       CAST(COALESCE(n.c, 0) - COALESCE(a.c, 0) AS DOUBLE) / 100 AS restatement,
       COALESCE(n.late, 0) AS late_transactions
FROM at_close a FULL OUTER JOIN now n ON a.month = n.month
