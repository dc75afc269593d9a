-- duplicate_key_report
, product_master_copies AS (SELECT *, count(*) AS copies FROM product_master GROUP BY ALL),
sales_wide_copies AS (SELECT *, count(*) AS copies FROM sales_wide GROUP BY ALL),
rofo_wide_copies AS (SELECT *, count(*) AS copies FROM rofo_wide GROUP BY ALL),
stock_onhand_copies AS (SELECT *, count(*) AS copies FROM stock_onhand GROUP BY ALL),
dup AS (
  SELECT 'product_master' AS table_name, regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, CAST(NULL AS VARCHAR) AS warehouse, sum(copies) AS row_count, count(*) AS distinct_rows FROM product_master_copies GROUP BY 2
  UNION ALL SELECT 'sales_wide' AS table_name, regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, CAST(NULL AS VARCHAR) AS warehouse, sum(copies) AS row_count, count(*) AS distinct_rows FROM sales_wide_copies GROUP BY 2
  UNION ALL SELECT 'rofo_wide' AS table_name, regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, CAST(NULL AS VARCHAR) AS warehouse, sum(copies) AS row_count, count(*) AS distinct_rows FROM rofo_wide_copies GROUP BY 2
  UNION ALL SELECT 'stock_onhand' AS table_name, regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, warehouse AS warehouse, sum(copies) AS row_count, count(*) AS distinct_rows FROM stock_onhand_copies GROUP BY 2, 3
)
SELECT table_name, sku_id, warehouse, row_count, distinct_rows, distinct_rows = 1 AS exact_copies
FROM dup WHERE row_count >= 2
