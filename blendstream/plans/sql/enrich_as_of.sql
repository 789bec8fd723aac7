-- uses: valid_purchases, valid_products, as_of_lines
SELECT * FROM as_of_lines
