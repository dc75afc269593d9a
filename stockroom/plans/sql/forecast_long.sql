-- forecast_long
SELECT sku_id, month_label, month, forecast_qty FROM forecast_long
