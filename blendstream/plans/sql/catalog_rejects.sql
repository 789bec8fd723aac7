-- uses: catalog_lines
SELECT line_no, id, price_text AS price FROM catalog_typed WHERE NOT coalesce(is_product, false)
