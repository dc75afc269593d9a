-- inventory_detail
SELECT sku_id, product_name, brand, abc_classification, stock_qty, avg_sales_3m, doi, cover_months,
       inventory_status, stock_value, qty_to_order, qty_to_reduce
FROM inventory
WHERE inventory_status IN ('Need Replenishment', 'High Stock') AND abc_classification IN ('A', 'B')
ORDER BY stock_value DESC, sku_id ASC, stock_qty DESC
