-- reorder_points
SELECT a.sku_id, COALESCE(d.avg_sales_3m, 0) AS avg_sales_3m, COALESCE(d.sales_std, 0) AS sales_std, l.lead AS lead_time_days,
       1.645 * COALESCE(d.sales_std, 0) * sqrt(l.lead / 30) AS safety_stock,
       COALESCE(d.avg_sales_3m, 0) * l.lead / 30 + 1.645 * COALESCE(d.sales_std, 0) * sqrt(l.lead / 30) AS reorder_point,
       COALESCE(s.qty, 0) AS on_hand, COALESCE(o.qty, 0) AS on_order,
       CASE WHEN l.lead IS NOT NULL THEN greatest(COALESCE(d.avg_sales_3m, 0) * l.lead / 30
         + 1.645 * COALESCE(d.sales_std, 0) * sqrt(l.lead / 30) - COALESCE(s.qty, 0) - COALESCE(o.qty, 0), 0) END AS shortfall_qty
FROM active a
LEFT JOIN demand d ON d.sku_id = a.sku_id
LEFT JOIN (SELECT sku_id, max(lead_time_days) AS lead FROM product WHERE lead_time_days >= 0 GROUP BY 1) l ON l.sku_id = a.sku_id
LEFT JOIN (SELECT sku_id, sum(stock_qty) AS qty FROM stock GROUP BY 1) s ON s.sku_id = a.sku_id
LEFT JOIN (SELECT sku_id, sum(greatest(COALESCE(order_qty, 0) - COALESCE(received_qty, 0), 0)) AS qty
           FROM po WHERE po_status IN ('Open', 'Partial') GROUP BY 1) o ON o.sku_id = a.sku_id
