-- clean_stock
SELECT sku_id, warehouse, stock_qty FROM stock
