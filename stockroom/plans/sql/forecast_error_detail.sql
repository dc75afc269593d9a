-- forecast_error_detail
SELECT sku_id, month, forecast_qty, order_qty, forecast_error, absolute_error, ape FROM detail
