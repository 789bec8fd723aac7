window_sales AS (
    SELECT product_id, format('{:,.2f}', CAST(SUM(total_purchase) AS DOUBLE)) AS sales,
           format('{:,}', CAST(SUM(quantity) AS BIGINT)) AS drinks, window_start AS start,
           window_start + INTERVAL 10 MINUTE AS "end", SUM(total_purchase) AS numeric_sales
    FROM (SELECT make_timestamp((epoch_us(transaction_time) // 300000000 - k) * 300000000) AS window_start,
                 product_id, total_purchase, quantity
          FROM valid_purchases, (VALUES (0), (1)) AS t(k))
    GROUP BY window_start, product_id
)
