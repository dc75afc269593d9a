-- Clean views of the six raw tabs, shared by every report query.
-- Keys and cells are trimmed of ASCII and Unicode white space; a number is an
-- optional sign, digits (optionally comma-grouped in threes), an optional fraction
-- and exponent; a date is yyyy-MM-dd or yyyy-MM-dd HH:mm:ss naming a real instant.
WITH
pm_t AS (
  SELECT *, regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k,
  regexp_replace(CAST(unit_price AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_unit_price, regexp_replace(CAST(sales_price_het AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_sales_price_het, regexp_replace(CAST(min_stock_level_month AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_min_stock_level_month, regexp_replace(CAST(max_stock_level_month AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_max_stock_level_month, regexp_replace(CAST(lead_time_days AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_lead_time_days
  FROM product_master
),
active AS (SELECT DISTINCT k AS sku_id FROM pm_t WHERE upper(status) = 'ACTIVE'),
product AS (
  SELECT k AS sku_id, status, product_name, brand, category, sku_tier,
  CASE WHEN regexp_full_match(t_unit_price, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_unit_price, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_unit_price, ',', '') AS DOUBLE) END AS unit_price, CASE WHEN regexp_full_match(t_sales_price_het, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_sales_price_het, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_sales_price_het, ',', '') AS DOUBLE) END AS sales_price_het, CASE WHEN regexp_full_match(t_min_stock_level_month, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_min_stock_level_month, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_min_stock_level_month, ',', '') AS DOUBLE) END AS min_stock_level_month, CASE WHEN regexp_full_match(t_max_stock_level_month, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_max_stock_level_month, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_max_stock_level_month, ',', '') AS DOUBLE) END AS max_stock_level_month, CASE WHEN regexp_full_match(t_lead_time_days, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_lead_time_days, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_lead_time_days, ',', '') AS DOUBLE) END AS lead_time_days,
  abc_classification
  FROM pm_t WHERE upper(status) = 'ACTIVE'
),
sales_w AS (SELECT regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, COLUMNS('(?i).*(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec).*') FROM sales_wide),
sales_u AS (SELECT * FROM sales_w UNPIVOT INCLUDE NULLS (cell FOR month_label IN (COLUMNS(* EXCLUDE (sku_id))))),
sales_m AS (
  SELECT sku_id, month_label, regexp_replace(CAST(cell AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, lower(month_label) AS l,
         regexp_extract(month_label, '([0-9]{2,4})', 1) AS y
  FROM sales_u WHERE sku_id IN (SELECT sku_id FROM active)
),
sales_long AS (
  SELECT sku_id, month_label, make_date(CASE WHEN length(y) = 2 THEN 2000 + CAST(y AS INTEGER) ELSE CAST(y AS INTEGER) END, CASE WHEN l LIKE '%jan%' THEN 1 WHEN l LIKE '%feb%' THEN 2 WHEN l LIKE '%mar%' THEN 3 WHEN l LIKE '%apr%' THEN 4 WHEN l LIKE '%may%' THEN 5 WHEN l LIKE '%jun%' THEN 6 WHEN l LIKE '%jul%' THEN 7 WHEN l LIKE '%aug%' THEN 8 WHEN l LIKE '%sep%' THEN 9 WHEN l LIKE '%oct%' THEN 10 WHEN l LIKE '%nov%' THEN 11 WHEN l LIKE '%dec%' THEN 12 END, 1) AS month,
         COALESCE(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t, ',', '') AS DOUBLE) END, CAST(0 AS DOUBLE)) AS sales_qty
  FROM sales_m
),
rofo_w AS (SELECT regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, COLUMNS('(?i).*(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec).*') FROM rofo_wide),
rofo_u AS (SELECT * FROM rofo_w UNPIVOT INCLUDE NULLS (cell FOR month_label IN (COLUMNS(* EXCLUDE (sku_id))))),
rofo_m AS (
  SELECT sku_id, month_label, regexp_replace(CAST(cell AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, lower(month_label) AS l,
         regexp_extract(month_label, '([0-9]{2,4})', 1) AS y
  FROM rofo_u WHERE sku_id IN (SELECT sku_id FROM active)
),
forecast_long AS (
  SELECT sku_id, month_label, make_date(CASE WHEN length(y) = 2 THEN 2000 + CAST(y AS INTEGER) ELSE CAST(y AS INTEGER) END, CASE WHEN l LIKE '%jan%' THEN 1 WHEN l LIKE '%feb%' THEN 2 WHEN l LIKE '%mar%' THEN 3 WHEN l LIKE '%apr%' THEN 4 WHEN l LIKE '%may%' THEN 5 WHEN l LIKE '%jun%' THEN 6 WHEN l LIKE '%jul%' THEN 7 WHEN l LIKE '%aug%' THEN 8 WHEN l LIKE '%sep%' THEN 9 WHEN l LIKE '%oct%' THEN 10 WHEN l LIKE '%nov%' THEN 11 WHEN l LIKE '%dec%' THEN 12 END, 1) AS month,
         COALESCE(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t, ',', '') AS DOUBLE) END, CAST(0 AS DOUBLE)) AS forecast_qty
  FROM rofo_m
),
po_t AS (
  SELECT po_number, regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id,
  regexp_replace(CAST(order_date AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_order_date, regexp_replace(CAST(expected_delivery_date AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_expected_delivery_date, regexp_replace(CAST(actual_delivery_date AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_actual_delivery_date, regexp_replace(CAST(order_qty AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_order_qty, regexp_replace(CAST(received_qty AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_received_qty, regexp_replace(CAST(unit_price AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_unit_price, regexp_replace(CAST(total_value AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_total_value,
  po_status, entered_at
  FROM po_lines
),
po_all AS (
  SELECT po_number, sku_id,
  CASE WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(t_order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(t_order_date, '%Y-%m-%d')) END AS order_date, CASE WHEN regexp_full_match(t_expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(t_expected_delivery_date, '%Y-%m-%d %H:%M:%S'), try_strptime(t_expected_delivery_date, '%Y-%m-%d')) END AS expected_delivery_date, CASE WHEN regexp_full_match(t_actual_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(t_actual_delivery_date, '%Y-%m-%d %H:%M:%S'), try_strptime(t_actual_delivery_date, '%Y-%m-%d')) END AS actual_delivery_date,
  CASE WHEN regexp_full_match(t_order_qty, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_order_qty, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_order_qty, ',', '') AS DOUBLE) END AS order_qty, CASE WHEN regexp_full_match(t_received_qty, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_received_qty, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_received_qty, ',', '') AS DOUBLE) END AS received_qty, CASE WHEN regexp_full_match(t_unit_price, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_unit_price, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_unit_price, ',', '') AS DOUBLE) END AS unit_price, CASE WHEN regexp_full_match(t_total_value, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t_total_value, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t_total_value, ',', '') AS DOUBLE) END AS total_value,
  po_status, entered_at
  FROM po_t
),
po AS (SELECT * FROM po_all WHERE sku_id IN (SELECT sku_id FROM active)),
po_monthly AS (
  SELECT sku_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         COALESCE(SUM(order_qty), CAST(0 AS DOUBLE)) AS order_qty
  FROM po WHERE order_date IS NOT NULL GROUP BY 1, 2
),
stock_t AS (SELECT regexp_replace(CAST(sku_id AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku_id, warehouse, regexp_replace(CAST(quantity_available AS VARCHAR), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM stock_onhand),
stock AS (
  SELECT sku_id, warehouse, COALESCE(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(t, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(t, ',', '') AS DOUBLE) END, CAST(0 AS DOUBLE)) AS stock_qty
  FROM stock_t WHERE sku_id IN (SELECT sku_id FROM active)
),
recent AS (SELECT month FROM (SELECT DISTINCT month FROM sales_long) ORDER BY month DESC LIMIT 3),
demand AS (
  SELECT sku_id, avg(sales_qty) AS avg_sales_3m, stddev_samp(sales_qty) AS sales_std
  FROM sales_long WHERE month IN (SELECT month FROM recent) GROUP BY sku_id
),
inv_base AS (
  SELECT s.sku_id, s.warehouse, s.stock_qty, p.product_name, p.brand, p.sku_tier, p.category,
         p.unit_price, p.sales_price_het, p.min_stock_level_month, p.max_stock_level_month,
         p.lead_time_days, p.abc_classification,
         COALESCE(d.avg_sales_3m, CAST(0 AS DOUBLE)) AS avg_sales_3m,
         COALESCE(d.sales_std, CAST(0 AS DOUBLE)) AS sales_std
  FROM stock s JOIN product p ON p.sku_id = s.sku_id LEFT JOIN demand d ON d.sku_id = s.sku_id
),
inv_cover AS (
  SELECT *,
    CASE WHEN avg_sales_3m > 0 THEN round_even(stock_qty / (avg_sales_3m / CAST(30 AS DOUBLE)) * CAST(10 AS DOUBLE), 0) / CAST(10 AS DOUBLE)
         ELSE CAST(999 AS DOUBLE) END AS doi,
    CASE WHEN avg_sales_3m > 0 THEN round_even(stock_qty / avg_sales_3m * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE)
         ELSE CAST(999 AS DOUBLE) END AS cover_months
  FROM inv_base
),
inv_status AS (
  SELECT *,
    CASE WHEN cover_months < min_stock_level_month THEN 'Need Replenishment'
         WHEN cover_months >= min_stock_level_month AND cover_months <= max_stock_level_month THEN 'Ideal'
         WHEN cover_months > max_stock_level_month THEN 'High Stock'
         ELSE 'Unknown' END AS inventory_status,
    stock_qty * COALESCE(unit_price, CAST(0 AS DOUBLE)) AS stock_value,
    round_even(min_stock_level_month * avg_sales_3m - stock_qty, 0) AS order_gap,
    round_even(stock_qty - max_stock_level_month * avg_sales_3m, 0) AS reduce_gap
  FROM inv_cover
),
inventory AS (
  SELECT sku_id, warehouse, stock_qty, product_name, brand, sku_tier, category, unit_price,
         sales_price_het, min_stock_level_month, max_stock_level_month, lead_time_days,
         abc_classification, avg_sales_3m, sales_std, doi, cover_months, inventory_status, stock_value,
         CASE WHEN inventory_status = 'Need Replenishment' AND order_gap > 0 THEN order_gap ELSE CAST(0 AS DOUBLE) END AS qty_to_order,
         CASE WHEN inventory_status = 'High Stock' AND reduce_gap > 0 THEN reduce_gap ELSE CAST(0 AS DOUBLE) END AS qty_to_reduce
  FROM inv_status
),
detail AS (
  SELECT f.sku_id, f.month, f.forecast_qty, p.order_qty,
         p.order_qty - f.forecast_qty AS forecast_error,
         abs(p.order_qty - f.forecast_qty) AS absolute_error,
         CASE WHEN f.forecast_qty > 0 THEN abs(p.order_qty - f.forecast_qty) / f.forecast_qty * CAST(100 AS DOUBLE)
              ELSE CAST(0 AS DOUBLE) END AS ape
  FROM forecast_long f JOIN po_monthly p ON p.sku_id = f.sku_id AND p.order_month = f.month
),
latest AS (SELECT max(month) AS month FROM sales_long)
