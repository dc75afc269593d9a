, band AS (SELECT sku_id, max(min_stock_level_month) AS lo, max(max_stock_level_month) AS hi FROM product GROUP BY 1),
site AS (
  SELECT s.sku_id, s.warehouse, s.qty, COALESCE(d.avg_sales_3m, 0) AS a, b.lo, b.hi,
         CASE WHEN d.avg_sales_3m > 0 THEN round_even(s.qty / d.avg_sales_3m * 100, 0) / 100 ELSE 999 END AS cover
  FROM (SELECT sku_id, warehouse, sum(stock_qty) AS qty FROM stock WHERE warehouse IS NOT NULL GROUP BY 1, 2) s
  JOIN band b ON b.sku_id = s.sku_id LEFT JOIN demand d ON d.sku_id = s.sku_id
),
giver AS (
  SELECT sku_id, warehouse, qty, sum(qty) OVER (PARTITION BY sku_id ORDER BY qty DESC, warehouse ROWS UNBOUNDED PRECEDING) AS stop
  FROM (SELECT sku_id, warehouse, round_even(qty - hi * a, 0) AS qty FROM site WHERE cover > hi AND NOT COALESCE(cover < lo, FALSE)) WHERE qty > 0
),
receiver AS (
  SELECT sku_id, warehouse, qty, sum(qty) OVER (PARTITION BY sku_id ORDER BY qty DESC, warehouse ROWS UNBOUNDED PRECEDING) AS stop
  FROM (SELECT sku_id, warehouse, round_even(lo * a - qty, 0) AS qty FROM site WHERE cover < lo) WHERE qty > 0
)
-- warehouse_transfers: the overlap of each giver's and each receiver's part of the running totals
SELECT g.sku_id, g.warehouse AS from_warehouse, r.warehouse AS to_warehouse,
       least(g.stop, r.stop) - greatest(g.stop - g.qty, r.stop - r.qty) AS transfer_qty
FROM giver g JOIN receiver r ON r.sku_id = g.sku_id AND g.stop - g.qty < r.stop AND r.stop - r.qty < g.stop
