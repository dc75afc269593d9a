, sold AS (SELECT sku_id, month, sum(sales_qty) AS qty FROM sales_long GROUP BY 1, 2),
price AS (SELECT sku_id, 0.7 * avg(unit_price) AS assumed FROM product GROUP BY 1),
cost AS (
  SELECT s.sku_id, s.qty, p.assumed, (
    SELECT arg_max(o.unit_price, (CAST(o.order_date AS DATE), o.unit_price)) FROM po o
    WHERE o.sku_id = s.sku_id AND o.order_date < s.month AND o.unit_price IS NOT NULL AND o.po_status IS DISTINCT FROM 'Cancelled') AS paid
  FROM sold s JOIN price p ON p.sku_id = s.sku_id
),
total AS (
  SELECT sku_id, sum(qty) AS sales_qty, COALESCE(sum(qty) FILTER (WHERE paid IS NULL), 0) AS assumed_qty,
         CASE WHEN count(*) FILTER (WHERE qty <> 0 AND COALESCE(paid, assumed) IS NULL) = 0
              THEN COALESCE(sum(qty * COALESCE(paid, assumed)), 0) END AS cost
  FROM cost GROUP BY 1
),
held AS (SELECT sku_id, sum(stock_value) AS value FROM inventory GROUP BY 1)
-- cost_of_goods_sold: each month's sales at the latest price paid before that month
SELECT a.sku_id, COALESCE(t.sales_qty, 0) AS sales_qty, COALESCE(t.assumed_qty, 0) AS assumed_qty,
       CASE WHEN t.sku_id IS NULL THEN 0 ELSE t.cost END AS cost_of_goods, COALESCE(h.value, 0) AS stock_value,
       CASE WHEN t.sku_id IS NOT NULL AND t.cost IS NULL THEN NULL WHEN h.value > 0 THEN COALESCE(t.cost, 0) / h.value ELSE 0 END AS turnover
FROM active a LEFT JOIN total t ON t.sku_id = a.sku_id LEFT JOIN held h ON h.sku_id = a.sku_id
