-- uses: catalog_lines
SELECT * FROM catalog_product_lines
