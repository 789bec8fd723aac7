-- uses: valid_purchases, valid_products, as_of_lines
SELECT CAST(timezone('UTC', d."timestamp") AS DATE) AS landed_day, count(*) AS messages,
       count(*) FILTER (WHERE v."offset" IS NULL) AS rejected,
       count(*) FILTER (WHERE v."offset" IS NOT NULL AND a."offset" IS NULL) AS unmatched,
       count(a."offset") AS loaded, CAST(coalesce(sum(a.total_purchase), 0) AS DECIMAL(28,2)) AS revenue
FROM pm_distinct d
LEFT JOIN valid_purchases v ON v.partition = d.partition AND v."offset" = d."offset"
LEFT JOIN as_of_lines a ON a.partition = d.partition AND a."offset" = d."offset"
GROUP BY 1
