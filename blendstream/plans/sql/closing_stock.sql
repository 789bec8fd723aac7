-- uses: valid_purchases, valid_products, stock_ledger
WITH RECURSIVE done AS (SELECT 1)
SELECT o.product_id, o.opening_level, CAST(coalesce(SUM(l.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COUNT(*) FILTER (WHERE l.restocked) AS BIGINT) AS restocks,
       CAST(o.opening_level - coalesce(SUM(l.quantity), 0) + 15 * COUNT(*) FILTER (WHERE l.restocked) AS BIGINT)
           AS closing_level
FROM opening o LEFT JOIN ledger l ON l.product_id = o.product_id
GROUP BY o.product_id, o.opening_level
