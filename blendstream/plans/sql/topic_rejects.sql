-- uses: valid_products, valid_restocks
WITH vmd AS (SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp", value FROM product_messages)
SELECT d.topic, d.partition, d."offset", timezone('UTC', d."timestamp") AS "timestamp", d.value
FROM vmd d ANTI JOIN valid_products v ON d.partition = v.partition AND d."offset" = v."offset"
UNION ALL
SELECT 'shop.restocks', r.partition, r."offset", timezone('UTC', r."timestamp"), r.value
FROM rm_distinct r ANTI JOIN valid_restocks v ON r.partition = v.partition AND r."offset" = v."offset"
