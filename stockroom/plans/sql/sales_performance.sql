-- sales_performance
, tots AS (
  SELECT (SELECT month FROM latest) AS month,
         COALESCE((SELECT sum(sales_qty) FROM sales_long WHERE month = (SELECT month FROM latest)), CAST(0 AS DOUBLE)) AS s,
         COALESCE((SELECT sum(forecast_qty) FROM forecast_long WHERE month = (SELECT month FROM latest)), CAST(0 AS DOUBLE)) AS f,
         COALESCE((SELECT sum(order_qty) FROM po
                   WHERE CAST(date_trunc('month', order_date) AS DATE) = (SELECT month FROM latest)), CAST(0 AS DOUBLE)) AS p
)
SELECT month, s AS total_sales, f AS total_forecast, p AS total_po,
       CASE WHEN f > 0 THEN s / f * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS sales_vs_forecast,
       CASE WHEN p > 0 THEN s / p * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS sales_vs_po,
       CASE WHEN f > 0 THEN p / f * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS po_vs_forecast
FROM tots
WHERE EXISTS (SELECT 1 FROM sales_long) AND EXISTS (SELECT 1 FROM forecast_long) AND EXISTS (SELECT 1 FROM po)
