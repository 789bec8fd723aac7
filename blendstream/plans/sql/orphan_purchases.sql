-- uses: valid_purchases, valid_products
SELECT partition, "offset", transaction_time, transaction_id, product_id, quantity, total_purchase
FROM valid_purchases
WHERE product_id NOT IN (SELECT product_id FROM valid_products)
