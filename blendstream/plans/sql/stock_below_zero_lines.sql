-- uses: valid_purchases, valid_products, stock_ledger
WITH RECURSIVE done AS (SELECT 1)
SELECT partition, "offset", product_id, transaction_time, CAST(level_after AS BIGINT) AS level_after, restocked
FROM ledger WHERE level_after < 0
