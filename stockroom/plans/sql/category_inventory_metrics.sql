-- category_inventory_metrics
SELECT sku_id, warehouse, stock_qty, category, avg_sales_3m, doi, cover_months, inventory_status,
       stock_value, qty_to_order, qty_to_reduce
FROM inventory WHERE category = (SELECT min(category) FROM product WHERE category IS NOT NULL AND category <> '')
