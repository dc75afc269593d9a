, later AS (SELECT DISTINCT trim(sku_id, E' \t\n\r' || chr(160)) AS sku_id FROM product_master_later WHERE upper(status) = 'ACTIVE'),
cells AS (
  SELECT sku_id, 'opening' AS part, 1 AS sign, quantity_available AS cell FROM stock_onhand
  UNION ALL SELECT sku_id, 'counted', 1, quantity_available FROM stock_onhand_later
  UNION ALL SELECT sku_id, 'receipts', CASE change WHEN 'add' THEN 1 ELSE -1 END, received_qty FROM po_changes
  UNION ALL SELECT sku_id, 'sold', 1, dec_25 FROM sales_wide_later
),
moved AS (
  SELECT trim(sku_id, E' \t\n\r' || chr(160)) AS sku_id, part, sign * COALESCE(CASE WHEN regexp_full_match(trim(cell, E' \t\n\r' || chr(160)), '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(replace(trim(cell, E' \t\n\r' || chr(160)), ',', '') AS DOUBLE) END, 0) AS qty
  FROM cells
),
summed AS (
  SELECT l.sku_id, COALESCE(sum(qty) FILTER (part = 'opening'), 0) AS opening_qty, COALESCE(sum(qty) FILTER (part = 'receipts'), 0) AS receipts_qty,
         COALESCE(sum(qty) FILTER (part = 'sold'), 0) AS sold_qty, COALESCE(sum(qty) FILTER (part = 'counted'), 0) AS counted_qty
  FROM later l LEFT JOIN moved m ON m.sku_id = l.sku_id GROUP BY l.sku_id
)
-- stock_reconciliation: all movements of a SKU in one list
SELECT sku_id, opening_qty, receipts_qty, sold_qty, opening_qty + receipts_qty - sold_qty AS expected_qty, counted_qty,
       counted_qty - (opening_qty + receipts_qty - sold_qty) AS difference_qty
FROM summed
