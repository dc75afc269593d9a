-- monthly_forecast_vs_po
SELECT month, sum(forecast_qty) AS forecast_qty, sum(order_qty) AS order_qty
FROM detail GROUP BY month ORDER BY month
