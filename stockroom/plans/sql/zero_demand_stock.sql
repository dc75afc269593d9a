-- zero_demand_stock
SELECT sku_id, warehouse, product_name, brand, stock_qty, stock_value, inventory_status
FROM inventory WHERE avg_sales_3m <= 0 AND stock_qty > 0 ORDER BY stock_value DESC, sku_id, warehouse
