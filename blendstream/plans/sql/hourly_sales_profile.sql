-- uses: valid_purchases
SELECT CAST(hour(transaction_time) AS INTEGER) AS hour, COUNT(*) AS lines,
       COUNT(DISTINCT transaction_id) AS baskets, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS revenue
FROM valid_purchases
GROUP BY 1
