-- executive_summary
, scor AS (SELECT (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE po_status = 'Closed') * CAST(100 AS DOUBLE) / count(*) END FROM po)
         AS perfect_order_fulfillment,
       v.tiv AS total_inventory_value,
       CASE WHEN v.tiv IS NULL THEN CAST(NULL AS DOUBLE)
            WHEN v.tiv > 0 THEN (SELECT sum(sales_qty) FROM sales_long) * (SELECT avg(unit_price) FROM product)
                                * CAST(0.7 AS DOUBLE) / v.tiv
            ELSE CAST(0 AS DOUBLE) END AS inventory_turnover
FROM (SELECT CASE WHEN count(*) > 0 THEN sum(stock_value) END AS tiv FROM inventory) v),
acc AS (SELECT max(m) AS m FROM (SELECT avg(ape) AS m FROM detail HAVING count(*) > 0)),
lm AS (
  SELECT COALESCE(sum(sales_qty) FILTER (WHERE month = (SELECT month FROM latest)), CAST(0 AS DOUBLE)) AS s FROM sales_long
),
lf AS (
  SELECT COALESCE(sum(forecast_qty) FILTER (WHERE month = (SELECT month FROM latest)), CAST(0 AS DOUBLE)) AS f FROM forecast_long
),
svf AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM sales_long) AND EXISTS (SELECT 1 FROM forecast_long) AND EXISTS (SELECT 1 FROM po)
              AND lf.f > 0 THEN lm.s / lf.f * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS v
  FROM lm CROSS JOIN lf
),
k AS (
  SELECT count(*) AS n, count(*) AS inventory_rows, COALESCE(sum(stock_qty), CAST(0 AS DOUBLE)) AS inventory_units,
         count(*) FILTER (WHERE inventory_status = 'Need Replenishment') AS replenish_rows,
       COALESCE(sum(stock_qty) FILTER (WHERE inventory_status = 'Need Replenishment'), CAST(0 AS DOUBLE)) AS replenish_units,
       count(*) FILTER (WHERE inventory_status = 'Ideal') AS ideal_rows,
       COALESCE(sum(stock_qty) FILTER (WHERE inventory_status = 'Ideal'), CAST(0 AS DOUBLE)) AS ideal_units,
       count(*) FILTER (WHERE inventory_status = 'High Stock') AS high_stock_rows,
       COALESCE(sum(stock_qty) FILTER (WHERE inventory_status = 'High Stock'), CAST(0 AS DOUBLE)) AS high_stock_units,
         sum(stock_value) AS total_inventory_value, avg(doi) AS avg_doi, avg(cover_months) AS avg_cover,
         COALESCE(sum(qty_to_order), CAST(0 AS DOUBLE)) + COALESCE(sum(qty_to_reduce), CAST(0 AS DOUBLE)) AS units_to_adjust
  FROM inventory
)
SELECT COALESCE(scor.inventory_turnover, CAST(0 AS DOUBLE)) AS inventory_turnover,
       COALESCE(scor.perfect_order_fulfillment, CAST(0 AS DOUBLE)) AS perfect_order_rate,
       CASE WHEN acc.m > 0 THEN CAST(100 AS DOUBLE) - acc.m ELSE CAST(0 AS DOUBLE) END AS forecast_accuracy,
       COALESCE(acc.m, CAST(0 AS DOUBLE)) AS overall_mape,
       svf.v AS sales_vs_forecast,
       CASE WHEN k.n > 0 THEN k.inventory_rows END AS inventory_rows,
       CASE WHEN k.n > 0 THEN k.inventory_units END AS inventory_units,
       CASE WHEN k.n > 0 THEN k.replenish_rows END AS replenish_rows,
       CASE WHEN k.n > 0 THEN k.replenish_units END AS replenish_units,
       CASE WHEN k.n > 0 THEN k.ideal_rows END AS ideal_rows,
       CASE WHEN k.n > 0 THEN k.ideal_units END AS ideal_units,
       CASE WHEN k.n > 0 THEN k.high_stock_rows END AS high_stock_rows,
       CASE WHEN k.n > 0 THEN k.high_stock_units END AS high_stock_units,
       CASE WHEN k.n > 0 THEN k.total_inventory_value END AS total_inventory_value,
       CASE WHEN k.n > 0 THEN k.avg_doi END AS avg_doi,
       CASE WHEN k.n > 0 THEN k.avg_cover END AS avg_cover,
       CASE WHEN k.n > 0 THEN k.units_to_adjust END AS units_to_adjust
FROM scor CROSS JOIN acc CROSS JOIN svf CROSS JOIN k
