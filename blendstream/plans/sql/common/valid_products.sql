vm_distinct AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM product_messages
),
vm_obj AS (
    SELECT partition, "offset",
           CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(TRY(decode(value)))
                THEN CASE WHEN json_type(TRY(decode(value))) = 'OBJECT' THEN TRY(decode(value)) END END AS j
    FROM vm_distinct
),
vm_typed AS (
    SELECT partition, "offset",
           CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.event_time'),
                                           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(j, '$.event_time') AS TIMESTAMP) END AS event_time,
           CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END
               AS product_id,
           CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END
               AS category,
           CASE WHEN json_type(j, '$.item') = 'VARCHAR' THEN json_extract_string(j, '$.item') END AS item,
           CASE WHEN json_type(j, '$.size') = 'VARCHAR' THEN json_extract_string(j, '$.size') END AS size,
           CASE WHEN json_type(j, '$.cogs') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.cogs') AS VARCHAR) AS DECIMAL(12,2)) END AS cogs,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.price') AS VARCHAR) AS DECIMAL(12,2)) END AS price,
           CASE WHEN json_type(j, '$.inventory_level') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.inventory_level') AS VARCHAR) AS INTEGER) END
               AS inventory_level,
           CASE WHEN json_type(j, '$.contains_fruit') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.contains_fruit') AS BOOLEAN) END AS contains_fruit,
           CASE WHEN json_type(j, '$.contains_veggies') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.contains_veggies') AS BOOLEAN) END AS contains_veggies,
           CASE WHEN json_type(j, '$.contains_nuts') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.contains_nuts') AS BOOLEAN) END AS contains_nuts,
           CASE WHEN json_type(j, '$.contains_caffeine') = 'BOOLEAN'
                THEN CAST(json_extract(j, '$.contains_caffeine') AS BOOLEAN) END AS contains_caffeine,
           CASE WHEN json_type(j, '$.propensity_to_buy') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.propensity_to_buy') AS VARCHAR) AS BIGINT) END
               AS propensity_to_buy
    FROM vm_obj
),
valid_products AS (
    SELECT * FROM vm_typed WHERE event_time IS NOT NULL AND product_id IS NOT NULL
),
latest_versions AS (
    SELECT * FROM valid_products
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY event_time DESC, partition DESC, "offset" DESC) = 1
)
