-- uses: valid_purchases
SELECT CAST(transaction_time AS DATE) AS day, COUNT(*) AS lines, COUNT(DISTINCT transaction_id) AS baskets,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS revenue,
       CAST(ROUND(CAST(SUM(total_purchase) AS DECIMAL(38,12)) / COUNT(DISTINCT transaction_id), 6)
            AS DECIMAL(22,6)) AS avg_basket
FROM valid_purchases
GROUP BY 1
