-- perfect_order_rate_by_month
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE po_status = 'Closed') AS closed_lines,
       count(*) FILTER (WHERE po_status = 'Closed') * CAST(100 AS DOUBLE) / count(*) AS perfect_order_rate
FROM po WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
