-- forecast_accuracy_by_sku
SELECT sku_id, count(*) AS matched_rows, avg(ape) AS mape, avg(forecast_error) AS bias,
       CASE WHEN sum(absolute_error) > 0 THEN sum(forecast_error) / sum(absolute_error) ELSE CAST(0 AS DOUBLE) END AS tracking_signal
FROM detail GROUP BY sku_id
