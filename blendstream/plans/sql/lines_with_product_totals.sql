-- uses: valid_purchases
SELECT partition, "offset", product_id, quantity, total_purchase,
       CAST(SUM(quantity) OVER (PARTITION BY product_id) AS BIGINT) AS product_quantity,
       CAST(SUM(total_purchase) OVER (PARTITION BY product_id) AS DECIMAL(28,2)) AS product_sales
FROM valid_purchases
