-- uses: valid_purchases
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, product_id, sales, drinks
FROM (SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, product_id,
             CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS sales, CAST(SUM(quantity) AS BIGINT) AS drinks,
             row_number() OVER (PARTITION BY window_start ORDER BY SUM(total_purchase) DESC, product_id) AS rank
      FROM (SELECT make_timestamp((epoch_us(transaction_time) // 300000000 - k) * 300000000) AS window_start,
                   product_id, total_purchase, quantity
            FROM valid_purchases, (VALUES (0), (1)) AS t(k))
      GROUP BY window_start, product_id)
WHERE rank <= 3
ORDER BY window_start DESC, rank
