-- uses: valid_purchases, valid_products, stock_ledger
WITH RECURSIVE policies AS (
    SELECT m AS min_inventory, a AS restock_amount FROM (VALUES (5), (10), (20)) t(m), (VALUES (10), (15), (30)) u(a)
),
sales AS MATERIALIZED (SELECT product_id, n, quantity FROM ordered_lines),
replay AS (
    SELECT min_inventory, restock_amount, product_id, 0 AS n, opening_level AS level, false AS restocked
    FROM opening, policies
    UNION ALL
    SELECT r.min_inventory, r.restock_amount, r.product_id, l.n,
           r.level - l.quantity + CASE WHEN r.level - l.quantity <= r.min_inventory THEN r.restock_amount ELSE 0 END,
           r.level - l.quantity <= r.min_inventory
    FROM replay r JOIN sales l ON l.product_id = r.product_id AND l.n = r.n + 1
),
closing AS (
    SELECT min_inventory, restock_amount, product_id, arg_max(level, n) AS level, count(*) FILTER (WHERE restocked) AS restocks,
           count(*) FILTER (WHERE level < 0 AND n > 0) AS below
    FROM replay GROUP BY ALL
)
SELECT CAST(min_inventory AS INTEGER) AS min_inventory, CAST(restock_amount AS INTEGER) AS restock_amount,
       CAST(sum(restocks) AS BIGINT) AS restocks, CAST(sum(restocks) * restock_amount AS BIGINT) AS units_restocked,
       CAST(sum(below) AS BIGINT) AS lines_below_zero, CAST(sum(level) AS BIGINT) AS closing_stock
FROM closing GROUP BY min_inventory, restock_amount
