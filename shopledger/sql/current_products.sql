SELECT product_id, name, category, brand, price, stock_quantity, rating, is_active FROM cp
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, file_name DESC, record_no DESC) = 1
