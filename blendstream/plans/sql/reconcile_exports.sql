-- uses: valid_purchases
WITH files AS (
    SELECT body FROM daily_exports
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), elements AS (
    SELECT json_extract(body, '$[' || i || ']') AS j FROM files, range(CAST(json_array_length(body) AS BIGINT)) AS r(i)
), exported AS (
    SELECT CASE WHEN json_type(j, '$.transaction_time') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.transaction_time'),
                                           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(j, '$.transaction_time') AS TIMESTAMP) END AS transaction_time,
           CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
           CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END AS product_id,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.price') AS VARCHAR) AS DECIMAL(12,2)) END AS price,
           CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.quantity') AS VARCHAR) AS INTEGER) END AS quantity,
           CASE WHEN json_type(j, '$.total_purchase') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.total_purchase') AS VARCHAR) AS DECIMAL(18,2)) END AS total_purchase
    FROM elements
), both_sides AS (
    SELECT transaction_time, transaction_id, product_id, price, quantity, total_purchase, 1 AS t, 0 AS e FROM valid_purchases
    WHERE CAST(transaction_time AS DATE) IN (SELECT CAST(transaction_time AS DATE) FROM exported WHERE COLUMNS(*) IS NOT NULL)
    UNION ALL
    SELECT *, 0, 1 FROM exported WHERE COLUMNS(*) IS NOT NULL
)
SELECT transaction_time, transaction_id, product_id, price, quantity, total_purchase,
       CAST(sum(t) AS BIGINT) AS topic_lines, CAST(sum(e) AS BIGINT) AS export_lines
FROM both_sides GROUP BY ALL HAVING sum(t) <> sum(e)
