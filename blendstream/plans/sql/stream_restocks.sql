-- uses: valid_purchases, valid_products
WITH RECURSIVE opening AS (
    SELECT product_id, CAST(coalesce(inventory_level, 0) AS BIGINT) AS opening_level FROM valid_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time, partition, "offset") = 1
), arrivals AS (
    SELECT p.partition, p."offset", p.product_id, p.transaction_time, p.quantity, o.opening_level,
           row_number() OVER (PARTITION BY p.product_id ORDER BY p."timestamp", p.partition, p."offset") AS n
    FROM valid_purchases p JOIN opening o ON p.product_id = o.product_id
), replay AS (
    SELECT product_id, n, partition, "offset", transaction_time, opening_level - quantity AS after_sale,
           CASE WHEN opening_level - quantity <= 10 THEN opening_level - quantity + 15
                ELSE opening_level - quantity END AS level
    FROM arrivals WHERE n = 1
    UNION ALL
    SELECT a.product_id, a.n, a.partition, a."offset", a.transaction_time, r.level - a.quantity,
           CASE WHEN r.level - a.quantity <= 10 THEN r.level - a.quantity + 15 ELSE r.level - a.quantity END
    FROM replay r JOIN arrivals a ON a.product_id = r.product_id AND a.n = r.n + 1
)
SELECT partition, "offset", transaction_time AS event_time, product_id, CAST(after_sale AS BIGINT) AS existing_level,
       CAST(15 AS INTEGER) AS stock_quantity, CAST(after_sale + 15 AS BIGINT) AS new_level
FROM replay WHERE after_sale <= 10
