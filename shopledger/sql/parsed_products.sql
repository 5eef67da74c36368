WITH files AS (
  SELECT DISTINCT file_name, landed_at, content FROM product_files WHERE suffix(file_name, '.json')
), docs AS (
  SELECT file_name, landed_at,
         CASE WHEN json_type(content) = 'ARRAY' THEN CAST(json_extract(content, '$[*]') AS JSON[])
              ELSE [CAST(content AS JSON)] END AS elems
  FROM files WHERE json_valid(content)
), elements AS (
  SELECT file_name, landed_at, i AS record_no, elems[i] AS e
  FROM (SELECT *, unnest(range(1, len(elems) + 1)) AS i FROM docs)
), typed AS (
  SELECT file_name, landed_at, record_no, e,
         json_type(e) = 'OBJECT' AS is_object,
         json_type(e, '$.product_id') AS t_id, json_extract_string(e, '$.product_id') AS s_id,
         json_type(e, '$.name') AS t_name, json_extract_string(e, '$.name') AS s_name,
         json_type(e, '$.category') AS t_cat, json_extract_string(e, '$.category') AS s_cat,
         json_type(e, '$.brand') AS t_brand, json_extract_string(e, '$.brand') AS s_brand,
         json_type(e, '$.price') AS t_price, json_extract_string(e, '$.price') AS s_price,
         json_type(e, '$.stock_quantity') AS t_stock, json_extract_string(e, '$.stock_quantity') AS s_stock,
         json_type(e, '$.rating') AS t_rating, json_extract_string(e, '$.rating') AS s_rating,
         json_type(e, '$.is_active') AS t_active, lower(json_extract_string(e, '$.is_active')) AS s_active
  FROM elements
), conv AS (
  SELECT *,
         CASE WHEN t_id IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (t_id = 'VARCHAR' AND regexp_full_match(s_id, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
              THEN TRY_CAST(ROUND(TRY_CAST(s_id AS DECIMAL(38, 10)), 0) AS BIGINT) END AS product_id,
         CASE WHEN t_stock IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (t_stock = 'VARCHAR' AND regexp_full_match(s_stock, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
              THEN TRY_CAST(ROUND(TRY_CAST(s_stock AS DECIMAL(38, 10)), 0) AS BIGINT) END AS stock_quantity,
         CASE WHEN t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (t_price = 'VARCHAR' AND regexp_full_match(s_price, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
              THEN TRY_CAST(s_price AS DOUBLE) END AS price,
         CASE WHEN t_rating IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (t_rating = 'VARCHAR' AND regexp_full_match(s_rating, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
              THEN TRY_CAST(s_rating AS DOUBLE) END AS rating,
         CASE WHEN t_active = 'BOOLEAN' THEN s_active = 'true'
              WHEN t_active = 'VARCHAR' AND s_active IN ('true', 't', 'yes', 'y', '1') THEN TRUE
              WHEN t_active = 'VARCHAR' AND s_active IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS is_active,
         CASE WHEN t_name = 'VARCHAR' THEN s_name END AS name,
         CASE WHEN t_cat = 'VARCHAR' THEN s_cat END AS category,
         CASE WHEN t_brand = 'VARCHAR' THEN s_brand END AS brand
  FROM typed
)
SELECT file_name, landed_at, record_no, product_id, name, category, brand, price, stock_quantity, rating, is_active,
       CASE WHEN NOT (is_object
                AND (t_id IS NULL OR t_id = 'NULL' OR product_id IS NOT NULL)
                AND (t_stock IS NULL OR t_stock = 'NULL' OR stock_quantity IS NOT NULL)
                AND (t_price IS NULL OR t_price = 'NULL' OR price IS NOT NULL)
                AND (t_rating IS NULL OR t_rating = 'NULL' OR rating IS NOT NULL)
                AND (t_active IS NULL OR t_active = 'NULL' OR is_active IS NOT NULL)
                AND (t_name IS NULL OR t_name = 'NULL' OR name IS NOT NULL)
                AND (t_cat IS NULL OR t_cat = 'NULL' OR category IS NOT NULL)
                AND (t_brand IS NULL OR t_brand = 'NULL' OR brand IS NOT NULL)) THEN 'conversion' END AS reason
FROM conv
