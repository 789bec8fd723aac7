catalog_typed AS (
    SELECT line_no, id, price AS price_text,
           (id IS NOT NULL AND id <> '' AND id <> 'ID'
            AND regexp_full_match(trim(price), '[+-]?(\d+(\.\d*)?|\.\d+)')
            AND TRY_CAST(trim(price) AS DECIMAL(12,2)) IS NOT NULL) AS is_product,
           category, item, size, cogs, price, inventory, contains_fruit, contains_veggies, contains_nuts,
           contains_caffeine, cat_weight, item_weight, total_weight, range_weight
    FROM catalog_rows
),
catalog_product_lines AS (
    SELECT line_no, TIMESTAMP '2026-03-02 05:00:00' AS event_time, id AS product_id, category, item, size,
           CASE WHEN regexp_full_match(trim(cogs), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN TRY_CAST(trim(cogs) AS DECIMAL(12,2)) END AS cogs,
           TRY_CAST(trim(price) AS DECIMAL(12,2)) AS price,
           CASE WHEN regexp_full_match(trim(inventory), '[+-]?\d+') THEN TRY_CAST(trim(inventory) AS INTEGER) END
               AS inventory_level,
           coalesce(lower(contains_fruit) = 'true', false) AS contains_fruit,
           coalesce(lower(contains_veggies) = 'true', false) AS contains_veggies,
           coalesce(lower(contains_nuts) = 'true', false) AS contains_nuts,
           coalesce(lower(contains_caffeine) = 'true', false) AS contains_caffeine,
           CASE WHEN regexp_full_match(trim(range_weight), '[+-]?\d+') THEN TRY_CAST(trim(range_weight) AS BIGINT) END
               AS propensity_to_buy
    FROM catalog_typed WHERE is_product
)
