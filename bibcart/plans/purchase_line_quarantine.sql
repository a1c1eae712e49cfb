-- Lines failing a check, with the first failing check.
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
c AS (
  SELECT line_id, CASE
    WHEN NOT coalesce(regexp_full_match(trim(product_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '[0-9]{8}'), false) THEN 'bad_product_code'
    WHEN coalesce(trim(category_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') = '' THEN 'missing_category'
    WHEN coalesce(trim(brand_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') = '' THEN 'missing_brand'
    WHEN amount IS NULL THEN 'missing_amount'
    WHEN qty = 0 THEN 'zero_qty' END AS reason
  FROM l)
SELECT line_id, reason FROM c WHERE reason IS NOT NULL
