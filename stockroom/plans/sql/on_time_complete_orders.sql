-- on_time_complete_orders
, judged AS (
  SELECT po_number, date_trunc('month', min(order_date))::DATE AS order_month,
         count(*) FILTER (WHERE po_status IS DISTINCT FROM 'Closed') = 0 AS closed,
         count(*) FILTER (WHERE (actual_delivery_date::DATE <= expected_delivery_date::DATE) IS NOT TRUE) = 0 AS on_time,
         count(*) FILTER (WHERE (received_qty >= order_qty) IS NOT TRUE) = 0 AS complete
  FROM po GROUP BY po_number
)
SELECT order_month, count(*) AS orders, count(*) FILTER (WHERE closed) AS closed_orders,
       count(*) FILTER (WHERE on_time) AS on_time_orders, count(*) FILTER (WHERE complete) AS complete_orders,
       count(*) FILTER (WHERE closed AND on_time AND complete) AS perfect_orders,
       count(*) FILTER (WHERE closed AND on_time AND complete) * 100.0::DOUBLE / count(*) AS perfect_pct
FROM judged GROUP BY order_month
