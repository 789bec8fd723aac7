-- uses: valid_purchases
SELECT transaction_id, COUNT(*) AS lines, COUNT(DISTINCT transaction_time) AS times,
       coalesce(bool_or(is_member) AND bool_or(NOT is_member), false) AS mixed_membership
FROM valid_purchases
GROUP BY transaction_id
HAVING COUNT(DISTINCT transaction_time) > 1 OR coalesce(bool_or(is_member) AND bool_or(NOT is_member), false)
