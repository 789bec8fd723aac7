-- uses: valid_purchases, valid_products, stock_ledger, valid_restocks
WITH RECURSIVE reported AS (
    SELECT product_id, COUNT(*) AS n, SUM(stock_quantity) AS u FROM valid_restocks GROUP BY product_id
), derived AS (
    SELECT product_id, COUNT(*) AS n, SUM(15) AS u FROM ledger WHERE restocked GROUP BY product_id
)
SELECT coalesce(r.product_id, d.product_id) AS product_id,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reported_events, CAST(coalesce(r.u, 0) AS BIGINT) AS reported_units,
       CAST(coalesce(d.n, 0) AS BIGINT) AS derived_events, CAST(coalesce(d.u, 0) AS BIGINT) AS derived_units,
       CAST(coalesce(r.u, 0) - coalesce(d.u, 0) AS BIGINT) AS unit_gap
FROM reported r FULL OUTER JOIN derived d ON r.product_id = d.product_id
