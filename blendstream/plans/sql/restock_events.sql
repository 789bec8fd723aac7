-- uses: valid_purchases, valid_products, stock_ledger
WITH RECURSIVE done AS (SELECT 1)
SELECT partition, "offset", transaction_time AS event_time, product_id, CAST(level_after_sale AS BIGINT) AS existing_level,
       CAST(15 AS INTEGER) AS stock_quantity, CAST(level_after AS BIGINT) AS new_level
FROM ledger WHERE restocked
