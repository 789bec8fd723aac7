-- uses: valid_purchases
SELECT partition, "offset", product_id,
       CAST(CASE WHEN coalesce(is_member, false) THEN 0.10 ELSE 0 END AS DECIMAL(5,4)) AS member_discount,
       CAST(CASE WHEN coalesce(add_supplements, false) THEN 1.99 ELSE 0 END AS DECIMAL(12,2)) AS supplement_price,
       CAST(ROUND(quantity * (price + CASE WHEN coalesce(add_supplements, false) THEN 1.99 ELSE 0 END)
                  * (1 - CASE WHEN coalesce(is_member, false) THEN 0.10 ELSE 0 END), 2) AS DECIMAL(18,2))
           AS computed_total,
       total_purchase,
       CAST(ROUND(quantity * (price + CASE WHEN coalesce(add_supplements, false) THEN 1.99 ELSE 0 END)
                  * (1 - CASE WHEN coalesce(is_member, false) THEN 0.10 ELSE 0 END), 2) AS DECIMAL(18,2))
           = total_purchase AS total_matches
FROM valid_purchases
