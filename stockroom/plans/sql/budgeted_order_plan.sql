, short AS (
  SELECT a.sku_id, COALESCE(d.avg_sales_3m, 0) * l.lead / 30 + 1.645 * COALESCE(d.sales_std, 0) * sqrt(l.lead / 30)
         - COALESCE(s.qty, 0) - COALESCE(o.qty, 0) AS qty, l.cost, l.list
  FROM active a
  JOIN (SELECT sku_id, max(lead_time_days) FILTER (WHERE lead_time_days >= 0) AS lead, max(unit_price) AS cost, max(sales_price_het) AS list
        FROM product GROUP BY 1) l ON l.sku_id = a.sku_id
  LEFT JOIN demand d ON d.sku_id = a.sku_id
  LEFT JOIN (SELECT sku_id, sum(stock_qty) AS qty FROM stock GROUP BY 1) s ON s.sku_id = a.sku_id
  LEFT JOIN (SELECT sku_id, sum(greatest(COALESCE(order_qty, 0) - COALESCE(received_qty, 0), 0)) AS qty
             FROM po WHERE po_status IN ('Open', 'Partial') GROUP BY 1) o ON o.sku_id = a.sku_id
),
served AS (
  SELECT *, greatest(sum(qty * cost) OVER () / 2 - COALESCE(sum(qty * cost) OVER (ORDER BY list / cost DESC, sku_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS money
  FROM short WHERE qty > 0 AND cost > 0 AND list > 0
)
-- budgeted_order_plan: best list price per cost first, while half of the whole cost lasts
SELECT s.sku_id, s.qty AS shortfall_qty, s.cost AS unit_price, s.list AS sales_price_het,
       CASE WHEN p.sku_id IS NOT NULL THEN least(s.qty, p.money / s.cost) END AS order_qty,
       CASE WHEN p.sku_id IS NOT NULL THEN least(s.qty * s.cost, p.money) END AS order_cost
FROM short s LEFT JOIN served p ON p.sku_id = s.sku_id WHERE s.qty > 0
