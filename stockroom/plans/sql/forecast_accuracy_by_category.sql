-- forecast_accuracy_by_category
SELECT c.category, count(*) AS matched_rows, avg(d.ape) AS mape, avg(d.forecast_error) AS bias,
       CAST(100 AS DOUBLE) - avg(d.ape) AS accuracy_pct
FROM detail d JOIN (SELECT DISTINCT sku_id, category FROM product) c ON c.sku_id = d.sku_id
GROUP BY c.category
