-- latest_month_by_sku
, lbs_u AS (
  SELECT sku_id, sales_qty AS s, CAST(0 AS DOUBLE) AS f, CAST(0 AS DOUBLE) AS p FROM sales_long WHERE month = (SELECT month FROM latest)
  UNION ALL SELECT sku_id, CAST(0 AS DOUBLE), forecast_qty, CAST(0 AS DOUBLE) FROM forecast_long WHERE month = (SELECT month FROM latest)
  UNION ALL SELECT sku_id, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), COALESCE(order_qty, CAST(0 AS DOUBLE)) FROM po
            WHERE CAST(date_trunc('month', order_date) AS DATE) = (SELECT month FROM latest)
),
lbs AS (
  SELECT sku_id, (SELECT month FROM latest) AS month, sum(s) AS sales_qty, sum(f) AS forecast_qty, sum(p) AS po_qty,
         CASE WHEN sum(f) > 0 THEN sum(s) / sum(f) * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS sales_vs_forecast
  FROM lbs_u GROUP BY sku_id
)
SELECT * FROM lbs
