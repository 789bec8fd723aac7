pm_distinct AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
    FROM purchase_messages
),
pm_text AS (
    SELECT partition, "offset", "timestamp", TRY(decode(value)) AS txt FROM pm_distinct
),
pm_obj AS (
    SELECT partition, "offset", "timestamp",
           CASE WHEN txt IS NOT NULL AND json_valid(txt)
                THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j
    FROM pm_text
),
pm_typed AS (
    SELECT partition, "offset", "timestamp",
           CASE WHEN json_type(j, '$.transaction_time') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.transaction_time'),
                                           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(j, '$.transaction_time') AS TIMESTAMP) END
               AS transaction_time,
           CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR'
                THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
           CASE WHEN json_type(j, '$.product_id') = 'VARCHAR'
                THEN json_extract_string(j, '$.product_id') END AS product_id,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.price') AS VARCHAR) AS DECIMAL(12,2)) END AS price,
           CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.quantity') AS VARCHAR) AS INTEGER) END AS quantity,
           CASE WHEN json_type(j, '$.is_member') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.is_member') AS BOOLEAN) END AS is_member,
           CASE WHEN json_type(j, '$.member_discount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.member_discount') AS VARCHAR) AS DECIMAL(5,4)) END
               AS member_discount,
           CASE WHEN json_type(j, '$.add_supplements') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.add_supplements') AS BOOLEAN) END AS add_supplements,
           CASE WHEN json_type(j, '$.supplement_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.supplement_price') AS VARCHAR) AS DECIMAL(12,2)) END
               AS supplement_price,
           CASE WHEN json_type(j, '$.total_purchase') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.total_purchase') AS VARCHAR) AS DECIMAL(18,2)) END
               AS total_purchase
    FROM pm_obj
),
valid_purchases AS (
    SELECT * FROM pm_typed
    WHERE transaction_time IS NOT NULL AND transaction_id IS NOT NULL AND product_id IS NOT NULL
      AND price IS NOT NULL AND quantity IS NOT NULL AND total_purchase IS NOT NULL
)
