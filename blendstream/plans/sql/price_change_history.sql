-- uses: valid_products
SELECT partition, "offset", product_id, event_time, old_price, new_price, old_cogs, new_cogs
FROM (SELECT partition, "offset", product_id, event_time,
             lag(price) OVER w AS old_price, price AS new_price, lag(cogs) OVER w AS old_cogs, cogs AS new_cogs,
             row_number() OVER w AS n
      FROM valid_products WINDOW w AS (PARTITION BY product_id ORDER BY event_time, partition, "offset"))
WHERE n > 1 AND (old_price IS DISTINCT FROM new_price OR old_cogs IS DISTINCT FROM new_cogs)
