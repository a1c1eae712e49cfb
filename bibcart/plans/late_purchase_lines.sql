-- Lines per sale date, lines over 24 hours late and the longest delay in hours.
WITH l AS (SELECT DISTINCT line_id, sold_at, recorded_at FROM purchase_lines),
d AS (SELECT CAST(sold_at AS DATE) AS sale_date,
             (epoch_us(recorded_at) - epoch_us(sold_at)) / 3600000000.0 AS delay FROM l)
SELECT sale_date, count(*) AS n_lines, count(*) FILTER (WHERE delay > 24) AS n_late, max(delay) AS max_delay_hours
FROM d GROUP BY sale_date
