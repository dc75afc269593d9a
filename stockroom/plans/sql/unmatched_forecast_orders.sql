-- unmatched_forecast_orders
, forecast_only AS (
  SELECT f.month, count(*) AS n, sum(f.forecast_qty) AS q FROM forecast_long f
  WHERE NOT EXISTS (SELECT 1 FROM po_monthly p WHERE p.sku_id = f.sku_id AND p.order_month = f.month)
  GROUP BY f.month
),
po_only AS (
  SELECT p.order_month AS month, count(*) AS n, sum(p.order_qty) AS q FROM po_monthly p
  WHERE NOT EXISTS (SELECT 1 FROM forecast_long f WHERE f.sku_id = p.sku_id AND f.month = p.order_month)
  GROUP BY p.order_month
)
SELECT COALESCE(a.month, b.month) AS month,
       COALESCE(a.n, 0) AS forecast_only_rows, COALESCE(a.q, CAST(0 AS DOUBLE)) AS forecast_only_qty,
       COALESCE(b.n, 0) AS po_only_rows, COALESCE(b.q, CAST(0 AS DOUBLE)) AS po_only_qty
FROM forecast_only a FULL OUTER JOIN po_only b ON a.month = b.month ORDER BY 1
