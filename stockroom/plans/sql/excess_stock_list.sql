-- excess_stock_list
SELECT sku_id, warehouse, product_name, brand, stock_qty, avg_sales_3m, cover_months,
       max_stock_level_month, qty_to_reduce, stock_value
FROM inventory WHERE qty_to_reduce > 0 ORDER BY qty_to_reduce DESC, sku_id, warehouse
