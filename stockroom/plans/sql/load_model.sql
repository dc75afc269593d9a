-- load_model
SELECT 'product' AS table_name, count(*) AS rows, CAST(NULL AS DOUBLE) AS qty_total FROM product
UNION ALL SELECT 'sales', count(*), sum(sales_qty) FROM sales_long
UNION ALL SELECT 'forecast', count(*), sum(forecast_qty) FROM forecast_long
UNION ALL SELECT 'po', count(*), sum(order_qty) FROM po
UNION ALL SELECT 'stock', count(*), sum(stock_qty) FROM stock
UNION ALL SELECT 'suppliers', count(*), CAST(NULL AS DOUBLE) FROM supplier_master
