-- inventory_value_by_brand
SELECT brand, count(*) AS rows, sum(stock_qty) AS stock_qty, sum(stock_value) AS stock_value,
       CASE WHEN sum(sum(stock_value)) OVER () <> 0 THEN sum(stock_value) * CAST(100 AS DOUBLE) / sum(sum(stock_value)) OVER () END
         AS value_share_pct
FROM inventory GROUP BY brand
