-- po_monthly
SELECT sku_id, order_month, order_qty FROM po_monthly
