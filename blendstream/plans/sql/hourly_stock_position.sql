-- uses: valid_purchases, valid_products, stock_ledger
WITH RECURSIVE hours AS (
    SELECT product_id, opening_level, TIMESTAMP '2026-03-02 01:00:00' + to_hours(CAST(h AS INTEGER)) AS hour_end
    FROM opening, range(672) AS r(h)
),
levels AS (
    SELECT product_id, date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS since, arg_max(level_after, n) AS level_after
    FROM ledger GROUP BY ALL
)
SELECT h.product_id, h.hour_end, coalesce(l.level_after, h.opening_level) AS stock_level
FROM hours h ASOF LEFT JOIN levels l ON h.product_id = l.product_id AND h.hour_end >= l.since
