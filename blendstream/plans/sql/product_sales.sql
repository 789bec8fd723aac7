-- uses: valid_purchases
SELECT product_id, CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS sales, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM valid_purchases
GROUP BY product_id
ORDER BY sales DESC, product_id
