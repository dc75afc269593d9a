-- unknown_sku_rows
, keys AS (SELECT k AS sku_id, bool_or(upper(status) = 'ACTIVE') AS is_active FROM pm_t GROUP BY k),
facts AS (
  SELECT 'sales_wide' AS table_name, sku_id FROM sales_w
  UNION ALL SELECT 'rofo_wide', sku_id FROM rofo_w
  UNION ALL SELECT 'po_lines', sku_id FROM po_t
  UNION ALL SELECT 'stock_onhand', sku_id FROM stock_t
)
SELECT f.table_name, CASE WHEN k.sku_id IS NULL THEN 'unknown' ELSE 'inactive' END AS reason,
       count(*) AS rows, count(DISTINCT f.sku_id) AS skus
FROM facts f LEFT JOIN keys k ON k.sku_id = f.sku_id
WHERE k.is_active IS NOT TRUE
GROUP BY 1, 2
