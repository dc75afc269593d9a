, sold AS (
  SELECT sku_id, sum(sales_qty) AS qty FROM sales_long
  WHERE month > (SELECT max(month) FROM sales_long) - INTERVAL 12 MONTH GROUP BY sku_id
),
typed AS (
  SELECT sku_id, max(unit_price) AS price, min(NULLIF(upper(trim(abc_classification, E' \t\n\r' || chr(160))), '')) AS typed_class
  FROM product GROUP BY sku_id
),
valued AS (SELECT sku_id, COALESCE(qty * price, 0) AS sales_value, typed_class FROM typed LEFT JOIN sold USING (sku_id)),
shared AS (
  SELECT v.*, CASE WHEN (SELECT sum(sales_value) FROM valued) > 0
    THEN 100 * COALESCE((SELECT sum(o.sales_value) FROM valued o WHERE o.sales_value > v.sales_value), 0) / (SELECT sum(sales_value) FROM valued) END AS pct
  FROM valued v
)
-- abc_classes: each SKU's place by sales value
SELECT sku_id, sales_value, pct AS larger_share_pct, CASE WHEN pct < 80 THEN 'A' WHEN pct < 95 THEN 'B' ELSE 'C' END AS abc_class, typed_class
FROM shared
