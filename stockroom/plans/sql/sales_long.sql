-- sales_long
SELECT sku_id, month_label, month, sales_qty FROM sales_long
