-- po_status_summary
SELECT po_status, count(*) AS lines, COALESCE(sum(order_qty), CAST(0 AS DOUBLE)) AS order_qty,
       COALESCE(sum(received_qty), CAST(0 AS DOUBLE)) AS received_qty,
       count(*) * CAST(100 AS DOUBLE) / sum(count(*)) OVER () AS share_pct
FROM po GROUP BY po_status
