-- uses: catalog_lines
WITH bounds AS (
    SELECT propensity_to_buy AS bound, arg_min(product_id, line_no) AS product_id
    FROM catalog_product_lines WHERE propensity_to_buy IS NOT NULL GROUP BY propensity_to_buy
), draws AS (
    SELECT CAST(range AS BIGINT) AS draw FROM range((SELECT MIN(bound) FROM bounds), (SELECT MAX(bound) FROM bounds) + 1)
), lower_b AS (
    SELECT d.draw, b.bound AS lo FROM draws d ASOF JOIN bounds b ON d.draw >= b.bound
), upper_b AS (
    SELECT d.draw, b.bound AS hi FROM draws d ASOF JOIN bounds b ON d.draw <= b.bound
)
SELECT l.draw, CASE WHEN u.hi - l.draw < l.draw - l.lo THEN u.hi ELSE l.lo END AS bound,
       b.product_id
FROM lower_b l JOIN upper_b u ON l.draw = u.draw
JOIN bounds b ON b.bound = CASE WHEN u.hi - l.draw < l.draw - l.lo THEN u.hi ELSE l.lo END
