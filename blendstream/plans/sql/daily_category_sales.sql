-- uses: valid_purchases, valid_products
SELECT CAST(p.transaction_time AS DATE) AS day, v.category, COUNT(*) AS lines,
       CAST(SUM(p.quantity) AS BIGINT) AS units, CAST(SUM(p.total_purchase) AS DECIMAL(28,2)) AS revenue
FROM valid_purchases p JOIN latest_versions v ON p.product_id = v.product_id
GROUP BY day, v.category
