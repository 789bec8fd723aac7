-- uses: valid_purchases, valid_products, as_of_lines
SELECT product_id, COUNT(*) AS lines, CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(purchase_quantity * product_cogs) AS DECIMAL(28,2)) AS cost,
       CAST(SUM(total_purchase) - SUM(purchase_quantity * product_cogs) AS DECIMAL(29,2)) AS margin
FROM as_of_lines WHERE product_cogs IS NOT NULL GROUP BY product_id
