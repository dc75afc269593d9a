-- monthly_plan_vs_actual
, u AS (
  SELECT month, sales_qty AS s, CAST(0 AS DOUBLE) AS f, CAST(0 AS DOUBLE) AS p FROM sales_long
  UNION ALL SELECT month, CAST(0 AS DOUBLE), forecast_qty, CAST(0 AS DOUBLE) FROM forecast_long
  UNION ALL SELECT CAST(date_trunc('month', order_date) AS DATE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), COALESCE(order_qty, CAST(0 AS DOUBLE))
            FROM po WHERE order_date IS NOT NULL
),
m AS (SELECT month, sum(s) AS s, sum(f) AS f, sum(p) AS p FROM u GROUP BY month)
SELECT month, s AS sales_qty, f AS forecast_qty, p AS po_qty,
       CASE WHEN f > 0 THEN s / f * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS sales_vs_forecast,
       CASE WHEN p > 0 THEN s / p * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS sales_vs_po,
       CASE WHEN f > 0 THEN p / f * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS po_vs_forecast
FROM m ORDER BY month
