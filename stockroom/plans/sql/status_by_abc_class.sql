-- status_by_abc_class
SELECT abc_classification, inventory_status, count(*) AS rows, sum(stock_qty) AS stock_qty,
       sum(stock_value) AS stock_value, sum(qty_to_order) AS qty_to_order, sum(qty_to_reduce) AS qty_to_reduce
FROM inventory GROUP BY abc_classification, inventory_status
