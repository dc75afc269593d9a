-- category_scope_counts
, cats AS (SELECT DISTINCT category FROM product),
pairs AS (SELECT DISTINCT sku_id, category FROM product),
tabs AS (SELECT * FROM (VALUES ('product'), ('sales'), ('forecast'), ('po'), ('stock')) v(table_name)),
counted AS (
  SELECT category, 'product' AS table_name, count(*) AS rows, CAST(NULL AS DOUBLE) AS qty_total FROM product GROUP BY category
  UNION ALL SELECT c.category, 'sales', count(*), sum(s.sales_qty) FROM sales_long s JOIN pairs c ON c.sku_id = s.sku_id GROUP BY c.category
  UNION ALL SELECT c.category, 'forecast', count(*), sum(f.forecast_qty) FROM forecast_long f JOIN pairs c ON c.sku_id = f.sku_id GROUP BY c.category
  UNION ALL SELECT c.category, 'po', count(*), sum(o.order_qty) FROM po o JOIN pairs c ON c.sku_id = o.sku_id GROUP BY c.category
  UNION ALL SELECT c.category, 'stock', count(*), sum(k.stock_qty) FROM stock k JOIN pairs c ON c.sku_id = k.sku_id GROUP BY c.category
)
SELECT g.category, t.table_name, COALESCE(x.rows, 0) AS rows, x.qty_total
FROM cats g CROSS JOIN tabs t LEFT JOIN counted x ON x.category IS NOT DISTINCT FROM g.category AND x.table_name = t.table_name
ORDER BY 1, 2
