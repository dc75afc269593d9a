-- stock_projection: a balance that may not fall below zero is the running total less its lowest value so far
, months AS (
  SELECT CAST(unnest(generate_series((SELECT month FROM latest) + INTERVAL 1 MONTH, (SELECT max(month) FROM forecast_long), INTERVAL 1 MONTH)) AS DATE) AS month
),
receipts AS (
  SELECT sku_id, greatest(COALESCE(CAST(date_trunc('month', expected_delivery_date) AS DATE), (SELECT min(month) FROM months)), (SELECT min(month) FROM months)) AS month,
         sum(greatest(COALESCE(order_qty, 0) - COALESCE(received_qty, 0), 0)) AS qty
  FROM po WHERE po_status IN ('Open', 'Partial') GROUP BY ALL
),
demanded AS (SELECT sku_id, month, sum(forecast_qty) AS qty FROM forecast_long GROUP BY ALL),
on_hand AS (SELECT sku_id, sum(stock_qty) AS qty FROM stock GROUP BY ALL),
flows AS (
  SELECT a.sku_id, m.month, COALESCE(h.qty, 0) AS on_hand, COALESCE(r.qty, 0) AS receipts_qty, COALESCE(d.qty, 0) AS demand_qty,
         COALESCE(h.qty, 0) + sum(COALESCE(r.qty, 0) - COALESCE(d.qty, 0)) OVER (PARTITION BY a.sku_id ORDER BY m.month) AS total
  FROM active a CROSS JOIN months m
  LEFT JOIN on_hand h ON h.sku_id = a.sku_id
  LEFT JOIN receipts r ON r.sku_id = a.sku_id AND r.month = m.month
  LEFT JOIN demanded d ON d.sku_id = a.sku_id AND d.month = m.month
),
closed AS (
  SELECT *, total - least(0, min(total) OVER (PARTITION BY sku_id ORDER BY month)) AS closing_qty FROM flows
),
opened AS (
  SELECT *, COALESCE(lag(closing_qty) OVER (PARTITION BY sku_id ORDER BY month), on_hand) AS opening_qty FROM closed
),
short AS (SELECT *, greatest(demand_qty - opening_qty - receipts_qty, 0) AS shortage_qty FROM opened)
SELECT sku_id, month, opening_qty, receipts_qty, demand_qty, closing_qty, shortage_qty,
       min(month) FILTER (WHERE shortage_qty > 0) OVER (PARTITION BY sku_id) AS first_shortage
FROM short
