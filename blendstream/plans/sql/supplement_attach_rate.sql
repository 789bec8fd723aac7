-- uses: valid_purchases, valid_products
SELECT v.category, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE coalesce(p.add_supplements, false)) AS with_supplement,
       CAST(COUNT(*) FILTER (WHERE coalesce(p.add_supplements, false)) AS DOUBLE) / COUNT(*) AS attach_rate,
       CAST(coalesce(SUM(p.quantity) FILTER (WHERE coalesce(p.add_supplements, false)), 0) AS BIGINT) AS supplement_units,
       CAST(coalesce(SUM(p.quantity * coalesce(p.supplement_price, 0)) FILTER (WHERE coalesce(p.add_supplements, false)), 0)
            AS DECIMAL(28,2)) AS supplement_revenue
FROM valid_purchases p JOIN latest_versions v ON p.product_id = v.product_id
GROUP BY v.category
