rm_distinct AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM restock_messages
),
rm_obj AS (
    SELECT partition, "offset", "timestamp", value,
           CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(TRY(decode(value)))
                THEN CASE WHEN json_type(TRY(decode(value))) = 'OBJECT' THEN TRY(decode(value)) END END AS j
    FROM rm_distinct
),
rm_typed AS (
    SELECT partition, "offset", "timestamp", value,
           CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.event_time'),
                                           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(j, '$.event_time') AS TIMESTAMP) END AS event_time,
           CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END
               AS product_id,
           CASE WHEN json_type(j, '$.existing_level') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.existing_level') AS VARCHAR) AS BIGINT) END AS existing_level,
           CASE WHEN json_type(j, '$.stock_quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.stock_quantity') AS VARCHAR) AS INTEGER) END AS stock_quantity,
           CASE WHEN json_type(j, '$.new_level') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.new_level') AS VARCHAR) AS BIGINT) END AS new_level
    FROM rm_obj
),
valid_restocks AS (
    SELECT partition, "offset", event_time, product_id, existing_level, stock_quantity, new_level FROM rm_typed
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND existing_level IS NOT NULL
      AND stock_quantity IS NOT NULL AND new_level IS NOT NULL
)
