-- replenishment_list
SELECT sku_id, warehouse, product_name, brand, stock_qty, avg_sales_3m, cover_months,
       min_stock_level_month, lead_time_days, qty_to_order
FROM inventory WHERE qty_to_order > 0 ORDER BY qty_to_order DESC, sku_id, warehouse
