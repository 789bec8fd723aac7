-- uses: valid_products
SELECT COUNT(product_id) AS product_count,
       CAST(ROUND(CAST(SUM(price) AS DECIMAL(38,12)) / COUNT(price), 6) AS DECIMAL(16,6)) AS avg_price,
       CAST(ROUND(CAST(SUM(cogs) AS DECIMAL(38,12)) / COUNT(cogs), 6) AS DECIMAL(16,6)) AS avg_cogs,
       CAST(CAST(ROUND(CAST(SUM(price) AS DECIMAL(38,12)) / COUNT(price), 6) AS DECIMAL(16,6))
            - CAST(ROUND(CAST(SUM(cogs) AS DECIMAL(38,12)) / COUNT(cogs), 6) AS DECIMAL(16,6))
            AS DECIMAL(17,6)) AS avg_gross_profit
FROM valid_products
