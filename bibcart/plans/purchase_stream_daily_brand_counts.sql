-- Lines, quantity and amount per sale date and trimmed brand code (null is a group).
WITH l AS (SELECT DISTINCT line_id, sold_at, brand_code, qty, amount FROM purchase_lines)
SELECT CAST(sold_at AS DATE) AS sale_date, trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS brand_code, count(*) AS n_lines,
       sum(qty) AS qty_total, sum(amount) AS amount_total
FROM l GROUP BY 1, 2
