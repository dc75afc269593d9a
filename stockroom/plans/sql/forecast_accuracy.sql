-- forecast_accuracy
SELECT avg(ape) AS overall_mape, avg(forecast_error) AS forecast_bias, count(*) AS matched_rows
FROM detail HAVING count(*) > 0
