-- inventory_overview
SELECT count(*) AS inventory_rows, COALESCE(sum(stock_qty), CAST(0 AS DOUBLE)) AS inventory_units,
       count(*) FILTER (WHERE inventory_status = 'Need Replenishment') AS replenish_rows,
       COALESCE(sum(stock_qty) FILTER (WHERE inventory_status = 'Need Replenishment'), CAST(0 AS DOUBLE)) AS replenish_units,
       count(*) FILTER (WHERE inventory_status = 'Ideal') AS ideal_rows,
       COALESCE(sum(stock_qty) FILTER (WHERE inventory_status = 'Ideal'), CAST(0 AS DOUBLE)) AS ideal_units,
       count(*) FILTER (WHERE inventory_status = 'High Stock') AS high_stock_rows,
       COALESCE(sum(stock_qty) FILTER (WHERE inventory_status = 'High Stock'), CAST(0 AS DOUBLE)) AS high_stock_units
FROM inventory
