-- uses: catalog_lines
WITH kept AS (
    SELECT MIN(line_no) AS line_no, id, cat_weight, item_weight, total_weight, range_weight
    FROM catalog_typed WHERE is_product
    GROUP BY id, category, item, size, cogs, price, inventory, contains_fruit, contains_veggies, contains_nuts,
             contains_caffeine, cat_weight, item_weight, total_weight, range_weight
), typed AS (
    SELECT line_no, id AS product_id,
           CASE WHEN regexp_full_match(trim(cat_weight), '[+-]?\d+') AND regexp_full_match(trim(item_weight), '[+-]?\d+')
                THEN CAST(trim(cat_weight) AS BIGINT) * CAST(trim(item_weight) AS BIGINT) END AS weight,
           CASE WHEN regexp_full_match(trim(total_weight), '[+-]?\d+') THEN CAST(trim(total_weight) AS BIGINT) END
               AS stored_total,
           CASE WHEN regexp_full_match(trim(range_weight), '[+-]?\d+') THEN CAST(trim(range_weight) AS BIGINT) END
               AS stored_range
    FROM kept
)
SELECT line_no, product_id, weight,
       CAST(SUM(coalesce(weight, 0)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS range_end,
       stored_total, stored_range,
       coalesce(weight = stored_total AND SUM(coalesce(weight, 0)) OVER (ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = stored_range, false) AS matches
FROM typed
