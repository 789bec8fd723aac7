opening AS (
    SELECT product_id, CAST(coalesce(inventory_level, 0) AS BIGINT) AS opening_level FROM valid_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time, partition, "offset") = 1
),
ordered_lines AS (
    SELECT p.partition, p."offset", p.product_id, p.transaction_time, p.quantity, o.opening_level,
           row_number() OVER (PARTITION BY p.product_id
                              ORDER BY p.transaction_time, p.transaction_id, p.partition, p."offset") AS n
    FROM valid_purchases p JOIN opening o ON p.product_id = o.product_id
),
ledger AS (
    SELECT product_id, n, partition, "offset", transaction_time, quantity,
           opening_level AS level_before, opening_level - quantity AS level_after_sale,
           opening_level - quantity <= 10 AS restocked,
           CASE WHEN opening_level - quantity <= 10 THEN opening_level - quantity + 15
                ELSE opening_level - quantity END AS level_after
    FROM ordered_lines WHERE n = 1
    UNION ALL
    SELECT l.product_id, l.n, l.partition, l."offset", l.transaction_time, l.quantity,
           g.level_after, g.level_after - l.quantity, g.level_after - l.quantity <= 10,
           CASE WHEN g.level_after - l.quantity <= 10 THEN g.level_after - l.quantity + 15
                ELSE g.level_after - l.quantity END
    FROM ledger g JOIN ordered_lines l ON l.product_id = g.product_id AND l.n = g.n + 1
)
