-- uses: valid_purchases
SELECT transaction_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS basket_total, MIN(transaction_time) AS first_time,
       bool_or(coalesce(is_member, false)) AS is_member
FROM valid_purchases
GROUP BY transaction_id
