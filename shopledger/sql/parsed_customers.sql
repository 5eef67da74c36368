WITH lines AS (
  SELECT DISTINCT file_name, landed_at, line_no, line FROM customer_lines
  WHERE suffix(file_name, '.csv') AND line_no > 1
), fields AS (
  SELECT file_name, landed_at, line_no, line,
         [CASE WHEN x IN ('NULL', 'null', '') THEN NULL ELSE x END
          FOR x IN string_split(regexp_replace(line, '\r$', ''), ',')] AS v
  FROM lines
), typed AS (
  SELECT file_name, landed_at, line_no, line, len(v) AS n, v,
         TRY_CAST(ROUND(TRY_CAST(v[1] AS DECIMAL(38, 10)), 0) AS BIGINT) AS customer_id,
         v[2] AS name, v[3] AS email, v[4] AS country, v[5] AS customer_type,
         CASE WHEN regexp_full_match(v[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[6], '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(v[6], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(v[6], '%m/%d/%Y') AS DATE)
         END AS registration_date,
         TRY_CAST(ROUND(TRY_CAST(v[7] AS DECIMAL(38, 10)), 0) AS BIGINT) AS age,
         v[8] AS gender,
         TRY_CAST(ROUND(TRY_CAST(v[9] AS DECIMAL(38, 10)), 0) AS BIGINT) AS total_purchases
  FROM fields
)
SELECT file_name, landed_at, line_no, line, customer_id, name, email, country, customer_type,
       registration_date, age, gender, total_purchases,
       CASE WHEN n <> 9 THEN 'field_count'
            WHEN NOT ((v[1] IS NULL OR (regexp_full_match(v[1], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND customer_id IS NOT NULL))
                  AND (v[7] IS NULL OR (regexp_full_match(v[7], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND age IS NOT NULL))
                  AND (v[9] IS NULL OR (regexp_full_match(v[9], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND total_purchases IS NOT NULL))
                  AND (v[6] IS NULL OR registration_date IS NOT NULL)) THEN 'conversion'
       END AS reason
FROM typed
