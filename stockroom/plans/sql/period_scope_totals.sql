-- period_scope_totals
, periods AS (
  SELECT 'last_3_months' AS period, CAST(month - INTERVAL 2 MONTH AS DATE) AS start_month, month AS end_month FROM latest
  UNION ALL SELECT 'last_6_months', CAST(month - INTERVAL 5 MONTH AS DATE), month FROM latest
  UNION ALL SELECT 'last_12_months', CAST(month - INTERVAL 11 MONTH AS DATE), month FROM latest
  UNION ALL SELECT 'year_to_date', CAST(date_trunc('year', month) AS DATE), month FROM latest
  UNION ALL SELECT 'all_time', CAST(NULL AS DATE), CAST(NULL AS DATE)
),
facts AS (
  SELECT month, sales_qty AS s, CAST(0 AS DOUBLE) AS f, CAST(0 AS DOUBLE) AS p, 1 AS sr, 0 AS fr, 0 AS pr FROM sales_long
  UNION ALL SELECT month, CAST(0 AS DOUBLE), forecast_qty, CAST(0 AS DOUBLE), 0, 1, 0 FROM forecast_long
  UNION ALL SELECT CAST(date_trunc('month', order_date) AS DATE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), COALESCE(order_qty, CAST(0 AS DOUBLE)), 0, 0, 1 FROM po
)
SELECT p.period, p.start_month, p.end_month,
       COALESCE(sum(x.s), CAST(0 AS DOUBLE)) AS sales_qty, COALESCE(sum(x.f), CAST(0 AS DOUBLE)) AS forecast_qty,
       COALESCE(sum(x.p), CAST(0 AS DOUBLE)) AS po_qty,
       CAST(COALESCE(sum(x.sr), 0) AS BIGINT) AS sales_rows, CAST(COALESCE(sum(x.fr), 0) AS BIGINT) AS forecast_rows,
       CAST(COALESCE(sum(x.pr), 0) AS BIGINT) AS po_lines
FROM periods p LEFT JOIN facts x
  ON p.start_month IS NULL OR (x.month >= p.start_month AND x.month <= p.end_month)
GROUP BY p.period, p.start_month, p.end_month ORDER BY p.period
