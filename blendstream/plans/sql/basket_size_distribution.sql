-- uses: valid_purchases
SELECT lines, COUNT(*) AS baskets, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT transaction_id, COUNT(*) AS lines FROM valid_purchases GROUP BY transaction_id)
GROUP BY lines
