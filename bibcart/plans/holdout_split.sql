-- First floor(0.6 n) of each customer's lines in time order are training, the rest test.
WITH l AS (SELECT DISTINCT line_id, customer_id, basket_id, sold_at, line_no FROM purchase_lines
           WHERE customer_id IS NOT NULL),
p AS (SELECT line_id, customer_id,
             row_number() OVER (PARTITION BY customer_id ORDER BY sold_at, basket_id, line_no, line_id) AS position,
             count(*) OVER (PARTITION BY customer_id) AS n
      FROM l)
SELECT line_id, customer_id, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= (n * 6) // 10 THEN 'train' ELSE 'test' END AS split
FROM p
