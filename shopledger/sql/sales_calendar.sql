-- uses: current_orders
WITH days AS (
  SELECT CAST(unnest(generate_series(MIN(transaction_date), MAX(transaction_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM f
)
SELECT d AS date_day,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month_num,
       strftime(d, '%b') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week_num,
       CAST(day(d) AS INTEGER) AS day_num
FROM days
