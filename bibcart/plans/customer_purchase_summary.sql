-- Lines, checkouts, distinct products, first and last sale and spend per customer.
WITH l AS (SELECT DISTINCT * FROM purchase_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS n_lines, count(DISTINCT basket_id) AS n_baskets,
       count(DISTINCT trim(product_code, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))) AS n_products, min(sold_at) AS first_sold, max(sold_at) AS last_sold,
       sum(amount) AS amount_total
FROM l GROUP BY customer_id
