SELECT product_id, name, category, brand,
       CASE WHEN price < 0 THEN 0.0 ELSE price END AS price,
       CASE WHEN stock_quantity >= 0 THEN stock_quantity ELSE 0 END AS stock_quantity,
       CASE WHEN rating BETWEEN 0 AND 5 THEN rating ELSE 0.0 END AS rating,
       is_active, file_name, landed_at, record_no
FROM pp
WHERE reason IS NULL
