-- scor_metrics
SELECT (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE po_status = 'Closed') * CAST(100 AS DOUBLE) / count(*) END FROM po)
         AS perfect_order_fulfillment,
       v.tiv AS total_inventory_value,
       CASE WHEN v.tiv IS NULL THEN CAST(NULL AS DOUBLE)
            WHEN v.tiv > 0 THEN (SELECT sum(sales_qty) FROM sales_long) * (SELECT avg(unit_price) FROM product)
                                * CAST(0.7 AS DOUBLE) / v.tiv
            ELSE CAST(0 AS DOUBLE) END AS inventory_turnover
FROM (SELECT CASE WHEN count(*) > 0 THEN sum(stock_value) END AS tiv FROM inventory) v
