-- uses: valid_purchases, valid_products
SELECT p.product_id, COUNT(*) AS transaction_count, CAST(SUM(p.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(p.total_purchase) AS DECIMAL(28,2)) AS total_purchases,
       CAST(floor(epoch_us(p.transaction_time) / 60000000) AS BIGINT) AS minutes_since_epoch
FROM valid_purchases p JOIN latest_versions v ON p.product_id = v.product_id
GROUP BY p.product_id, minutes_since_epoch
