-- monthly_accuracy
SELECT month, sum(forecast_qty) AS forecast_qty, sum(order_qty) AS order_qty, avg(ape) AS mape,
       CAST(100 AS DOUBLE) - avg(ape) AS accuracy_pct
FROM detail GROUP BY month ORDER BY month
