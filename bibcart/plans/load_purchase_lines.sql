-- The loaded table: one row per line id plus its UTC sale date.
SELECT DISTINCT line_id, customer_id, basket_id, sold_at, line_no, product_code, category_code, brand_code,
       qty, amount, recorded_at, CAST(sold_at AS DATE) AS sale_date
FROM purchase_lines
