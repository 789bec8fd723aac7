-- uses: valid_purchases
SELECT transaction_time, transaction_id, product_id, price, quantity, is_member, member_discount, add_supplements,
       supplement_price, total_purchase
FROM valid_purchases
