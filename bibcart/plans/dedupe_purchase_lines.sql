-- One row per line id (repeated line ids are identical rows).
SELECT DISTINCT line_id, customer_id, basket_id, sold_at, line_no, product_code, category_code, brand_code,
       qty, amount, recorded_at
FROM purchase_lines
