WITH feed AS (
    SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", TRY(decode(value)) AS txt
    FROM (SELECT topic, partition, "offset", "timestamp", value FROM product_messages
          UNION ALL SELECT topic, partition, "offset", "timestamp", value FROM purchase_messages
          UNION ALL SELECT topic, partition, "offset", "timestamp", value FROM restock_messages)
), objects AS (
    SELECT *, CASE WHEN topic = 'shop.purchases' THEN '$.transaction_time' ELSE '$.event_time' END AS time_path
    FROM feed
    WHERE CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END
)
SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
       CASE WHEN json_type(txt, '$.product_id') = 'VARCHAR' THEN json_extract_string(txt, '$.product_id') END
           AS product_id,
       CASE WHEN json_type(txt, time_path) = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(txt, time_path),
                                       '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(json_extract_string(txt, time_path) AS TIMESTAMP) END AS event_time,
       txt AS payload
FROM objects
