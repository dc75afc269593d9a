-- clean_purchase_orders
SELECT po_number, sku_id, order_date, expected_delivery_date, actual_delivery_date, order_qty,
       received_qty, unit_price, total_value, po_status, entered_at FROM po
