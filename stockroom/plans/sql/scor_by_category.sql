-- scor_by_category
, cats AS (SELECT DISTINCT category FROM product),
pairs AS (SELECT DISTINCT sku_id, category FROM product),
ord AS (
  SELECT c.category, count(*) AS lines, count(*) FILTER (WHERE o.po_status = 'Closed') AS closed
  FROM po o JOIN pairs c ON c.sku_id = o.sku_id GROUP BY c.category
),
val AS (SELECT category, sum(stock_value) AS tiv FROM inventory GROUP BY category),
sold AS (SELECT c.category, sum(s.sales_qty) AS q FROM sales_long s JOIN pairs c ON c.sku_id = s.sku_id GROUP BY c.category),
price AS (SELECT category, avg(unit_price) AS up FROM product GROUP BY category)
SELECT g.category,
       CASE WHEN o.lines > 0 THEN o.closed * CAST(100 AS DOUBLE) / o.lines END AS perfect_order_fulfillment,
       v.tiv AS total_inventory_value,
       CASE WHEN v.tiv IS NULL THEN CAST(NULL AS DOUBLE) WHEN v.tiv > 0 THEN s.q * p.up * CAST(0.7 AS DOUBLE) / v.tiv
            ELSE CAST(0 AS DOUBLE) END AS inventory_turnover
FROM cats g LEFT JOIN ord o ON o.category IS NOT DISTINCT FROM g.category LEFT JOIN val v ON v.category IS NOT DISTINCT FROM g.category
LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM g.category LEFT JOIN price p ON p.category IS NOT DISTINCT FROM g.category
