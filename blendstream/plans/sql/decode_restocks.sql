-- uses: valid_restocks
SELECT partition, "offset", event_time, product_id, existing_level, stock_quantity, new_level FROM valid_restocks
