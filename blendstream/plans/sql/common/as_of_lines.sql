versions_at AS (
    SELECT * FROM valid_products
    QUALIFY row_number() OVER (PARTITION BY product_id, event_time ORDER BY partition DESC, "offset" DESC) = 1
),
as_of_lines AS (
    SELECT p.partition, p."offset", v.event_time AS version_time, p.transaction_time, p.transaction_id,
           p.product_id, v.category AS product_category, v.item AS product_name, v.size AS product_size,
           v.cogs AS product_cogs, v.price AS product_price, v.contains_fruit, v.contains_veggies,
           v.contains_nuts, v.contains_caffeine, p.price AS purchase_price, p.quantity AS purchase_quantity,
           p.is_member, p.member_discount, p.add_supplements, p.supplement_price, p.total_purchase
    FROM valid_purchases p ASOF JOIN versions_at v
      ON p.product_id = v.product_id AND p.transaction_time >= v.event_time
)
