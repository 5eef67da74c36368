-- uses: current_orders
SELECT transaction_date,
       COUNT(*) AS total_orders,
       COUNT(DISTINCT customer_id) AS total_customers,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(cents) AS DOUBLE) / 100 AS total_revenue,
       CAST((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_order_value
FROM f
GROUP BY transaction_date
