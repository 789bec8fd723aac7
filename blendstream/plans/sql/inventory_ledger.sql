-- uses: valid_purchases, valid_products, stock_ledger
WITH RECURSIVE done AS (SELECT 1)
SELECT partition, "offset", product_id, transaction_time, quantity, CAST(level_before AS BIGINT) AS level_before,
       CAST(level_after_sale AS BIGINT) AS level_after_sale, restocked, CAST(level_after AS BIGINT) AS level_after
FROM ledger
