-- uses: valid_purchases
SELECT coalesce(is_member, false) AS member, COUNT(*) AS lines, COUNT(DISTINCT transaction_id) AS baskets,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS revenue,
       CAST(ROUND(CAST(SUM(total_purchase) AS DECIMAL(38,12)) / COUNT(*), 6) AS DECIMAL(22,6)) AS avg_line
FROM valid_purchases
GROUP BY 1
