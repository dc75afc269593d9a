-- raw_cell_validation
, rv_p_c AS (SELECT unit_price, sales_price_het, min_stock_level_month, max_stock_level_month, lead_time_days FROM product_master),
rv_p_u AS (SELECT * FROM rv_p_c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
rv_s_c AS (SELECT COLUMNS('(?i).*(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec).*') FROM sales_wide),
rv_s_u AS (SELECT * FROM rv_s_c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
rv_f_c AS (SELECT COLUMNS('(?i).*(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec).*') FROM rofo_wide),
rv_f_u AS (SELECT * FROM rv_f_c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
rv_n_c AS (SELECT order_qty, received_qty, unit_price, total_value FROM po_lines),
rv_n_u AS (SELECT * FROM rv_n_c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
rv_d_c AS (SELECT order_date, expected_delivery_date, actual_delivery_date FROM po_lines),
rv_d_u AS (SELECT * FROM rv_d_c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
rv_k_c AS (SELECT quantity_available FROM stock_onhand),
rv_k_u AS (SELECT * FROM rv_k_c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
rv AS (
  SELECT 'product_master' AS table_name, column_name, v, FALSE AS is_date FROM rv_p_u
  UNION ALL SELECT 'sales_wide', column_name, v, FALSE FROM rv_s_u
  UNION ALL SELECT 'rofo_wide', column_name, v, FALSE FROM rv_f_u
  UNION ALL SELECT 'po_lines', column_name, v, FALSE FROM rv_n_u
  UNION ALL SELECT 'po_lines', column_name, v, TRUE FROM rv_d_u
  UNION ALL SELECT 'stock_onhand', column_name, v, FALSE FROM rv_k_u
),
rv_t AS (SELECT table_name, column_name, is_date, regexp_replace(CAST(v AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM rv)
SELECT table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE t IS NULL OR t = '') AS empty_cells,
       count(*) FILTER (WHERE NOT (t IS NULL OR t = '')
                        AND (CASE WHEN is_date THEN CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%d')) END IS NULL ELSE CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t, ',', '') AS DOUBLE) END IS NULL END)) AS bad_cells
FROM rv_t GROUP BY table_name, column_name
