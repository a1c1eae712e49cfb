-- Distinct items per customer at product, category and brand level, sorted.
WITH l AS (SELECT DISTINCT line_id, customer_id, product_code, category_code, brand_code
           FROM purchase_lines WHERE customer_id IS NOT NULL),
x AS (
  SELECT 'product' AS level, customer_id, CASE WHEN trim(product_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '' AND trim(product_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '0' THEN trim(product_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS item FROM l
  UNION ALL SELECT 'category', customer_id, CASE WHEN trim(category_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '' AND trim(category_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '0' THEN trim(category_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END FROM l
  UNION ALL SELECT 'brand', customer_id, CASE WHEN trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '' AND trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) <> '0' THEN trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END FROM l
)
SELECT level, customer_id, coalesce(list_sort(list_distinct(list(item))), []) AS items
FROM x GROUP BY level, customer_id
