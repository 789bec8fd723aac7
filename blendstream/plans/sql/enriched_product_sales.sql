-- uses: valid_purchases, valid_products
SELECT p.product_id, v.item AS product_name, v.category AS product_category,
       CAST(SUM(p.quantity) AS BIGINT) AS quantity, CAST(SUM(p.total_purchase) AS DECIMAL(28,2)) AS sales
FROM valid_purchases p JOIN latest_versions v ON p.product_id = v.product_id
GROUP BY p.product_id, v.item, v.category
ORDER BY sales DESC, p.product_id
