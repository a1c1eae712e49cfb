-- Final customer table of the purchase stream: brand basket, distinct lines, last sale.
WITH l AS (SELECT DISTINCT line_id, customer_id, sold_at, brand_code FROM purchase_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, coalesce(list_sort(list_distinct(list(CASE WHEN trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '' AND trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '0' THEN trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END))), []) AS items, count(*) AS n_lines,
       max(sold_at) AS last_sold
FROM l GROUP BY customer_id
