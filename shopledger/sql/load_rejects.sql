-- uses: parsed_customers, parsed_products, product_landings
SELECT 'customer' AS entity, file_name, landed_at, line_no - 1 AS record_no, reason, line AS raw
FROM pc WHERE reason IS NOT NULL
UNION ALL
SELECT 'product', file_name, landed_at, CAST(record_no AS BIGINT), reason, CAST(NULL AS VARCHAR)
FROM pp WHERE reason IS NOT NULL
UNION ALL
SELECT 'product', file_name, landed_at, CAST(NULL AS BIGINT), 'bad_json', CAST(NULL AS VARCHAR)
FROM pl WHERE NOT valid
