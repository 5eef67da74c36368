WITH raw AS (
  SELECT DISTINCT ON (file_name, landed_at, file_row) *
  FROM order_rows WHERE suffix(file_name, '.parquet')
), marked AS (
  SELECT *,
         COALESCE(transaction_id IS NOT NULL AND total_amount > 0, FALSE) AS passes,
         CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS cents
  FROM raw
), latest AS (
  SELECT transaction_id, MAX((landed_at, file_name, file_row)) AS top
  FROM marked WHERE passes GROUP BY transaction_id
), classified AS (
  SELECT m.*,
         CASE WHEN NOT m.passes THEN 'dropped'
              WHEN (m.landed_at, m.file_name, m.file_row) = l.top THEN 'current'
              ELSE 'superseded' END AS status
  FROM marked m LEFT JOIN latest l ON m.transaction_id = l.transaction_id
)
SELECT CAST(year(transaction_date) AS INTEGER) AS year,
       COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE status = 'dropped') AS dropped_rows,
       COUNT(*) FILTER (WHERE status = 'superseded') AS superseded_rows,
       COUNT(*) FILTER (WHERE status = 'current') AS current_rows,
       CAST(SUM(cents) AS DOUBLE) / 100 AS raw_amount,
       CAST(COALESCE(SUM(cents) FILTER (WHERE status = 'current'), 0) AS DOUBLE) / 100 AS current_amount
FROM classified
GROUP BY 1
