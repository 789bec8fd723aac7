-- uses: valid_purchases
SELECT d.partition, d."offset", timezone('UTC', d."timestamp") AS "timestamp", d.value
FROM pm_distinct d ANTI JOIN valid_purchases v ON d.partition = v.partition AND d."offset" = v."offset"
