-- uses: valid_purchases, valid_products
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue, units
FROM (SELECT v.category, p.product_id, CAST(SUM(p.total_purchase) AS DECIMAL(28,2)) AS revenue,
             CAST(SUM(p.quantity) AS BIGINT) AS units,
             row_number() OVER (PARTITION BY v.category ORDER BY SUM(p.total_purchase) DESC, p.product_id) AS rank
      FROM valid_purchases p JOIN latest_versions v ON p.product_id = v.product_id
      GROUP BY v.category, p.product_id)
WHERE rank <= 3
