-- uses: valid_purchases
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
FROM (SELECT DISTINCT transaction_id, product_id FROM valid_purchases) a
JOIN (SELECT DISTINCT transaction_id, product_id FROM valid_purchases) b
  ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2
