WITH files AS (
  SELECT DISTINCT file_name, landed_at, content FROM product_files WHERE suffix(file_name, '.json')
)
SELECT file_name, landed_at, json_valid(content) AS valid,
       CASE WHEN NOT json_valid(content) THEN 0
            WHEN json_type(content) = 'ARRAY' THEN json_array_length(content)
            ELSE 1 END AS n_elements
FROM files
