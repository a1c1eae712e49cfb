-- Distinct brand codes (no nulls, no '0') of each checkout, sorted, and its line count.
WITH l AS (SELECT DISTINCT line_id, basket_id, brand_code FROM purchase_lines)
SELECT basket_id, coalesce(list_sort(list_distinct(list(CASE WHEN trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '' AND trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '0' THEN trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END))), []) AS items, count(*) AS n_lines
FROM l GROUP BY basket_id
