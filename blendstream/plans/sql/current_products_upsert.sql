-- uses: valid_products
SELECT event_time, product_id, category, item, size, cogs, price, inventory_level, contains_fruit,
       contains_veggies, contains_nuts, contains_caffeine, propensity_to_buy
FROM latest_versions
