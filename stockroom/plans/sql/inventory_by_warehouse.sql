-- inventory_by_warehouse
SELECT warehouse, count(*) AS rows, sum(stock_qty) AS stock_qty, sum(stock_value) AS stock_value,
       count(*) FILTER (WHERE inventory_status = 'Need Replenishment') AS replenish_rows,
       count(*) FILTER (WHERE inventory_status = 'Ideal') AS ideal_rows,
       count(*) FILTER (WHERE inventory_status = 'High Stock') AS high_stock_rows,
       count(*) FILTER (WHERE inventory_status = 'Unknown') AS unknown_rows,
       sum(qty_to_order) AS units_to_order, sum(qty_to_reduce) AS units_to_reduce
FROM inventory GROUP BY warehouse
