-- uses: valid_purchases
SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", transaction_time, seen_max,
       CAST(epoch_us(seen_max) - epoch_us(transaction_time) AS BIGINT) AS lateness_us
FROM (SELECT partition, "offset", "timestamp", transaction_time,
             MAX(transaction_time) OVER (ORDER BY "timestamp"
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen_max
      FROM valid_purchases)
WHERE seen_max IS NOT NULL AND epoch_us(seen_max) - epoch_us(transaction_time) > 600000000
