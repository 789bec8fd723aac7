-- uses: valid_purchases
SELECT product_id, day, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY product_id ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
           AS cumulative_revenue
FROM (SELECT product_id, CAST(transaction_time AS DATE) AS day,
             CAST(SUM(total_purchase) AS DECIMAL(28,2)) AS revenue
      FROM valid_purchases GROUP BY 1, 2)
